WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trx_iso_cntry_cd, dist_id, bal_type_id, amount ORDER BY trx_date, trx_id NULLS LAST) AS pair_no
    FROM postings
    WHERE trx_date IS NOT NULL
)
SELECT c.trx_iso_cntry_cd, c.dist_id, c.bal_type_id, c.amount, c.pair_no,
       c.trx_id AS credit_trx_id, c.trx_date AS credit_date, d.trx_id AS debit_trx_id, d.trx_date AS debit_date
FROM numbered c
JOIN numbered d ON d.amount = -c.amount AND d.pair_no = c.pair_no
    AND d.trx_iso_cntry_cd IS NOT DISTINCT FROM c.trx_iso_cntry_cd
    AND d.dist_id IS NOT DISTINCT FROM c.dist_id
    AND d.bal_type_id IS NOT DISTINCT FROM c.bal_type_id
WHERE c.amount > 0

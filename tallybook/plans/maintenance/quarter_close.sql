WITH staged AS (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id, amount, true AS is_raw,
           trx_id IS NULL OR row_number() OVER (
               PARTITION BY trx_id, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt
           ) = 1 AS is_once,
           is_once AND NOT EXISTS (SELECT 1 FROM closing_corrections c WHERE c.trx_id = p.trx_id) AS is_final
    FROM postings p
    WHERE quarter = '2018Q3' AND loaded_at < TIMESTAMP '2018-10-06'
    UNION ALL
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id, amount, false, false, true
    FROM closing_postings
    WHERE quarter = '2018Q3'
),
sums AS (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id,
           coalesce(sum(amount) FILTER (is_raw), 0) AS raw_total,
           coalesce(sum(amount) FILTER (is_once), 0) AS once_total,
           coalesce(sum(amount) FILTER (is_final), 0) AS closed_total,
           count(*) FILTER (is_final) AS closed_rows
    FROM staged
    GROUP BY ALL
)
SELECT trx_iso_cntry_cd, dist_id, bal_type_id, raw_total, once_total - raw_total AS resent_change,
       closed_total - once_total AS correction_change, closed_total, closed_rows
FROM sums

SELECT quarter AS period, trx_iso_cntry_cd, dist_id, bal_type_id,
       round_even(sum(total), 2) AS quarter_total,
       sum(round_even(total, 2)) AS months_total,
       round_even(sum(total), 2) - sum(round_even(total, 2)) AS difference
FROM (
    SELECT quarter, month, trx_iso_cntry_cd, dist_id, bal_type_id, coalesce(sum(amount), 0) AS total
    FROM postings
    WHERE trx_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING difference <> 0

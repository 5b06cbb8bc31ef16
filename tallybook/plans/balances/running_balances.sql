SELECT trx_iso_cntry_cd, dist_id, bal_type_id, month AS period, movement,
       sum(movement) OVER (PARTITION BY trx_iso_cntry_cd, dist_id, bal_type_id, left(month, 4) ORDER BY month) AS year_to_date,
       sum(movement) OVER (PARTITION BY trx_iso_cntry_cd, dist_id, bal_type_id ORDER BY month) AS closing
FROM (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id, month, coalesce(sum(amount), 0) AS movement
    FROM postings
    WHERE trx_date IS NOT NULL
    GROUP BY ALL
)

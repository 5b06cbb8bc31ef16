WITH monthly AS (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id, month, month_index, coalesce(sum(amount), 0) AS movement
    FROM postings
    WHERE trx_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.trx_iso_cntry_cd, m.dist_id, m.bal_type_id, m.month AS period,
       sum(e.movement) AS trailing_total, count(*)::INT AS active_months
FROM monthly m
JOIN monthly e ON e.month_index BETWEEN m.month_index - 11 AND m.month_index
    AND e.trx_iso_cntry_cd IS NOT DISTINCT FROM m.trx_iso_cntry_cd
    AND e.dist_id IS NOT DISTINCT FROM m.dist_id
    AND e.bal_type_id IS NOT DISTINCT FROM m.bal_type_id
GROUP BY ALL

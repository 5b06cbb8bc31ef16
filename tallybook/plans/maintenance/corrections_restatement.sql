SELECT month AS period, trx_iso_cntry_cd, dist_id, bal_type_id,
       coalesce(sum(amount) FILTER (NOT corrected), 0) AS total_before,
       coalesce(sum(amount) FILTER (corrected), 0) AS total_after,
       coalesce(sum(CASE WHEN corrected THEN amount ELSE -amount END), 0) AS difference
FROM (
    SELECT month, trx_iso_cntry_cd, dist_id, bal_type_id, amount, false AS corrected FROM postings
    UNION ALL
    SELECT month, trx_iso_cntry_cd, dist_id, bal_type_id, amount, true FROM corrected_postings
)
WHERE month IS NOT NULL
GROUP BY ALL
HAVING difference <> 0

WITH series AS (
    SELECT trx_iso_cntry_cd, bal_type_id, list(DISTINCT month_index) AS months
    FROM postings
    WHERE month BETWEEN '2016M01' AND '2018M10'
    GROUP BY ALL
), silent AS (
    SELECT trx_iso_cntry_cd, bal_type_id, printf('%04dM%02d', n // 12, n % 12 + 1) AS month,
           n - row_number() OVER (PARTITION BY trx_iso_cntry_cd, bal_type_id ORDER BY n) AS gap
    FROM series, generate_series(2016 * 12, 2018 * 12 + 9) calendar(n)
    WHERE n > list_min(months) AND NOT list_contains(months, n)
)
SELECT trx_iso_cntry_cd, bal_type_id, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS month_count, max(month) = '2018M10' AS ongoing
FROM silent
GROUP BY trx_iso_cntry_cd, bal_type_id, gap

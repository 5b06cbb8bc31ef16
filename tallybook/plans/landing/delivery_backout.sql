SELECT quarter AS period, trx_iso_cntry_cd, dist_id, bal_type_id,
       count(*) FILTER (withdrawn) AS removed_lines, coalesce(sum(amount) FILTER (withdrawn), 0) AS removed_total,
       count(*) FILTER (NOT withdrawn) AS kept_lines, coalesce(sum(amount) FILTER (NOT withdrawn), 0) AS kept_total
FROM delivered_postings
JOIN (
    SELECT file_path, row_number() OVER (PARTITION BY file_text ORDER BY modified_at, file_path) > 1 AS withdrawn
    FROM deliveries
    WHERE ready
) USING (file_path)
WHERE trx_date IS NOT NULL
GROUP BY ALL
HAVING removed_lines > 0

SELECT file_path,
       CASE WHEN greatest(modified_at, marked_at) < TIMESTAMP '2017-01-01' THEN 1
            WHEN greatest(modified_at, marked_at) < TIMESTAMP '2018-01-01' THEN 2
            ELSE 3 END AS load_no,
       len(body) AS line_count,
       coalesce(amount_sum, 0) AS amount_sum
FROM deliveries
LEFT JOIN (SELECT file_path, sum(amount) AS amount_sum FROM delivered_postings GROUP BY ALL) USING (file_path)
WHERE ready AND usable

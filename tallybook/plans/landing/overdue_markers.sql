SELECT file_path, modified_at,
       CASE WHEN d.marked_at < TIMESTAMP '2018-11-15' THEN d.marked_at END AS marked_at,
       (waited_micros // 86400000000)::INT AS days_waited,
       count(p.file_path) AS posting_count, coalesce(sum(amount), 0) AS amount_sum
FROM (
    SELECT file_path, modified_at, marked_at,
           epoch_us(least(marked_at, TIMESTAMP '2018-11-15')) - epoch_us(modified_at) AS waited_micros
    FROM deliveries
) d
LEFT JOIN (SELECT * FROM delivered_postings WHERE trx_date IS NOT NULL) p USING (file_path)
WHERE waited_micros > 86400000000
GROUP BY ALL

SELECT request_id, period, trx_iso_cntry_cd, bal_type_id, coalesce(sum(amount), 0) AS exact_total
FROM (
    SELECT DISTINCT request_id, dist_id, requested_at, period, lo_month, hi_month
    FROM range_requests
    JOIN range_windows ON kind = 'request' AND owner = request_id
)
JOIN postings USING (dist_id)
WHERE month_index BETWEEN lo_month AND hi_month AND loaded_at <= requested_at
GROUP BY ALL

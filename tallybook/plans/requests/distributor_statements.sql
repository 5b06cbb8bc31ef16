SELECT request_id, period, trx_iso_cntry_cd, bal_type_id, round_even(sum(amount), 2)::VARCHAR AS total
FROM (
    SELECT DISTINCT request_id, dist_id, period, lo_month, hi_month
    FROM range_requests
    JOIN range_windows ON kind = 'request' AND owner = request_id
)
JOIN postings USING (dist_id)
WHERE month_index BETWEEN lo_month AND hi_month
GROUP BY ALL

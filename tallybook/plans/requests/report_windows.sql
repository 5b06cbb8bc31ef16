SELECT DISTINCT request_id, period, freq, lo_month, hi_month,
       printf('BAL_Range_%s-%s_%s', upper(freq), period, strftime(requested_at, '%m.%d.%Y-%H%M%S.%g')) AS report
FROM range_requests
JOIN range_windows ON kind = 'request' AND owner = request_id

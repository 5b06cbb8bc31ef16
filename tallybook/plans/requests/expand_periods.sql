SELECT DISTINCT owner AS request_id, period, freq, lo_month, hi_month
FROM range_windows
WHERE kind = 'request' AND form = 'each'

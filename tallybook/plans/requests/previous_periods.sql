SELECT request_id, requested_at::DATE AS as_of,
       strftime(as_of - INTERVAL 1 MONTH, '%YM%m') AS previous_month,
       printf('%04dQ%d', year(as_of - INTERVAL 3 MONTH), quarter(as_of - INTERVAL 3 MONTH)) AS previous_quarter
FROM range_requests

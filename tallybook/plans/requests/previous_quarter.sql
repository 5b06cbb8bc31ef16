SELECT request_id, requested_at::DATE AS as_of,
       printf('%04dQ%d', year(as_of - INTERVAL 3 MONTH), quarter(as_of - INTERVAL 3 MONTH)) AS previous_quarter
FROM range_requests

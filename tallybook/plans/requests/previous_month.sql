SELECT request_id, requested_at::DATE AS as_of, strftime(as_of - INTERVAL 1 MONTH, '%YM%m') AS previous_month
FROM range_requests

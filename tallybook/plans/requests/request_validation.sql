SELECT owner AS request_id, pos, item, status, form, first_period, last_period
FROM range_items
WHERE kind = 'request'

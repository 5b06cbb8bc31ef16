SELECT owner AS request_id, pos, item, form, freq, lo_month, hi_month
FROM range_items
WHERE kind = 'request'

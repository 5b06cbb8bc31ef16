SELECT selection, trx_id, trx_date, trx_iso_cntry_cd, dist_id, bal_type_id, amount
FROM postings
JOIN (
    VALUES ('period', '2018M10', '2018M10'), ('upto', '0001M01', '2016M03'), ('span', '2015M12', '2016M02')
) selections(selection, first_month, last_month) ON month BETWEEN first_month AND last_month

SELECT period, trx_iso_cntry_cd, dist_id, bal_type_id, coalesce(sum(amount), 0) AS closing, max(month) AS last_active
FROM postings
JOIN (SELECT printf('2018M%02d', n) AS period FROM generate_series(1, 10) months(n)) ON month <= period
GROUP BY ALL

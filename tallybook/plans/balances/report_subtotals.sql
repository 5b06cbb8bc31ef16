SELECT CASE grouping(trx_iso_cntry_cd, bal_type_id, dist_id)
           WHEN 0 THEN 'account' WHEN 1 THEN 'type' WHEN 3 THEN 'country' ELSE 'grand' END AS level,
       trx_iso_cntry_cd, dist_id, bal_type_id,
       count(DISTINCT (trx_iso_cntry_cd, dist_id, bal_type_id)) AS account_count,
       round_even(sum(amount), 2)::VARCHAR AS total
FROM postings
WHERE quarter = '2018Q3'
GROUP BY ROLLUP (trx_iso_cntry_cd, bal_type_id, dist_id)
HAVING count(*) > 0

SELECT month AS period, trx_iso_cntry_cd, dist_id, bal_type_id,
       sum(coalesce(amount, 0)) FILTER (NOT late) AS published_total,
       count(*) FILTER (late) AS late_rows,
       coalesce(sum(amount) FILTER (late), 0) AS late_sum,
       coalesce(sum(amount), 0) AS final_total,
       max(loaded_at) AS last_loaded_at
FROM (SELECT *, loaded_at >= last_day(trx_date) + 6 AS late FROM postings)
GROUP BY ALL
HAVING late_rows > 0

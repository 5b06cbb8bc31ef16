SELECT *,
       coalesce(this_month, 0) - coalesce(prior_month, 0) AS month_change,
       coalesce(this_month, 0) - coalesce(year_ago, 0) AS year_change,
       year_change::DOUBLE / nullif(abs(year_ago), 0)::DOUBLE AS year_change_ratio
FROM (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id,
           sum(coalesce(amount, 0)) FILTER (month = '2018M10') AS this_month,
           sum(coalesce(amount, 0)) FILTER (month = '2018M09') AS prior_month,
           sum(coalesce(amount, 0)) FILTER (month = '2017M10') AS year_ago
    FROM postings
    WHERE month IN ('2018M10', '2018M09', '2017M10')
    GROUP BY ALL
)

SELECT trx_iso_cntry_cd, dist_id, bal_type_id, sum(amount) AS closing,
       coalesce(sum(remaining) FILTER (age <= 30), 0) AS days_0_30,
       coalesce(sum(remaining) FILTER (age BETWEEN 31 AND 90), 0) AS days_31_90,
       coalesce(sum(remaining) FILTER (age BETWEEN 91 AND 365), 0) AS days_91_365,
       coalesce(sum(remaining) FILTER (age > 365), 0) AS days_over_365
FROM (
    SELECT *, DATE '2018-09-30' - trx_date AS age,
           sum(greatest(amount, 0)) OVER (account ORDER BY trx_date ROWS UNBOUNDED PRECEDING) AS credits_so_far,
           sum(least(amount, 0)) OVER account AS debits,
           greatest(least(amount, credits_so_far + debits), 0) AS remaining
    FROM postings
    WHERE quarter <= '2018Q3' AND amount IS NOT NULL
    WINDOW account AS (PARTITION BY trx_iso_cntry_cd, dist_id, bal_type_id)
)
GROUP BY ALL
HAVING closing > 0

SELECT strftime(loaded_at, '%YM%m') AS load_month, trx_iso_cntry_cd,
       count(*) AS row_count,
       count(*) FILTER (trx_date IS NULL) AS undated,
       count(*) FILTER (bal_amt IS NULL) AS missing_amount,
       count(*) FILTER (bal_amt IS NOT NULL AND amount IS NULL) AS bad_amount,
       count(*) FILTER (dist_id IS NULL OR bal_type_id IS NULL) AS missing_key,
       count(*) FILTER (trx_date > loaded_at::DATE) AS future_dated,
       count(*) FILTER (loaded_at::DATE - trx_date > 30) AS late,
       count(DISTINCT dist_id) AS distributor_count
FROM postings
GROUP BY ALL

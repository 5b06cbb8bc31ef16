SELECT *,
       sum(exact_total) FILTER (trx_iso_cntry_cd = proper_country) OVER spellings AS proper_total,
       sum(exact_total) OVER spellings AS merged_total
FROM (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id, count(*) AS row_count, coalesce(sum(amount), 0) AS exact_total,
           upper(regexp_replace(trx_iso_cntry_cd, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS proper_country
    FROM postings
    GROUP BY trx_iso_cntry_cd, dist_id, bal_type_id
)
WINDOW spellings AS (PARTITION BY proper_country, dist_id, bal_type_id)
QUALIFY trx_iso_cntry_cd <> proper_country

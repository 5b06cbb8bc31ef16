SELECT p.trx_iso_cntry_cd, p.dist_id, p.bal_type_id,
       d.dist_id IS NULL AS unknown_distributor,
       t.bal_type_id IS NULL AS unknown_type,
       d.home_cntry_cd IS NOT NULL AND d.home_cntry_cd IS DISTINCT FROM p.trx_iso_cntry_cd AS other_country,
       count(*) AS row_count, coalesce(sum(amount), 0) AS exact_total
FROM postings p
LEFT JOIN distributors d ON d.dist_id = p.dist_id
LEFT JOIN balance_types t ON t.bal_type_id = p.bal_type_id
WHERE unknown_distributor OR unknown_type OR other_country
GROUP BY ALL

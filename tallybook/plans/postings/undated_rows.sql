SELECT trx_id, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt,
       CASE WHEN trx_dt IS NULL OR regexp_full_match(trx_dt, '[[:space:]]*') THEN 'missing'
            WHEN regexp_matches(trx_dt, '^[[:space:]]*\d{1,2}/\d{1,2}/\d{4}(\D|$)') THEN 'impossible'
            ELSE 'unreadable' END AS reason
FROM postings
WHERE trx_date IS NULL

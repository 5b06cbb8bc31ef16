SELECT trx_id, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt,
       CASE WHEN regexp_full_match(signed, '-?[1-9]\d{0,2},\d{3}') THEN 'ambiguous'
            WHEN proposed_amount IS NULL THEN 'unknown' ELSE 'proposed' END AS status,
       proposed_amount
FROM (
    SELECT *,
           upper(regexp_replace(bal_amt, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS written,
           CASE WHEN regexp_full_match(written, '\([\d.,]+\)|[\d.,]+(-| ?DR)') THEN '-' || trim(written, '()- DR')
                WHEN regexp_full_match(written, '[\d.,]+ ?CR|\+[\d.,]+') THEN trim(written, '+ CR')
                ELSE written END AS signed,
           TRY_CAST(CASE WHEN regexp_full_match(signed, '-?[1-9]\d{0,2},\d{3}') THEN NULL
                         WHEN regexp_full_match(signed, '-?(\d+|[1-9]\d{0,2}(,\d{3})+)(\.\d+)?') THEN replace(signed, ',', '')
                         WHEN regexp_full_match(signed, '-?(\d+|[1-9]\d{0,2}(\.\d{3})+),\d+') THEN replace(replace(signed, '.', ''), ',', '.')
                    END AS DECIMAL(28, 6)) AS proposed_amount
    FROM postings
    WHERE bal_amt IS NOT NULL AND amount IS NULL
)

-- The postings of whole branch exports, as a ledger of text.
SELECT fields[list_position(header, 'trx_dt')] AS trx_dt,
       fields[list_position(header, 'trx_iso_cntry_cd')] AS trx_iso_cntry_cd,
       fields[list_position(header, 'dist_id')] AS dist_id,
       fields[list_position(header, 'bal_type_id')] AS bal_type_id,
       fields[list_position(header, 'bal_amt')] AS bal_amt
FROM (
    SELECT header, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM branch_lines
    WHERE declared = found
)

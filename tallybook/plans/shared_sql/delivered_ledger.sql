-- The lines of all files with a usable header, as a ledger of text.
SELECT file_path, ready,
       fields[list_position(header, 'trx_dt')] AS trx_dt,
       fields[list_position(header, 'trx_iso_cntry_cd')] AS trx_iso_cntry_cd,
       fields[list_position(header, 'dist_id')] AS dist_id,
       fields[list_position(header, 'bal_type_id')] AS bal_type_id,
       fields[list_position(header, 'bal_amt')] AS bal_amt
FROM delivery_lines
WHERE usable

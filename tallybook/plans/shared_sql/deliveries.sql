-- Every CSV file with its marker, if any, and its lines that are not blank, each split into fields.
SELECT * EXCLUDE (lines),
       lines[2:] AS body,
       list_transform(lines[1], lambda name: lower(name)) AS header,
       coalesce(list_has_all(header, ['trx_dt', 'trx_iso_cntry_cd', 'dist_id', 'bal_type_id', 'bal_amt']), false) AS usable
FROM (
    SELECT f.file_path, f.modified_at, f.file_text, m.file_path IS NOT NULL AS ready, m.modified_at AS marked_at,
           [
               [
                   nullif(CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"') ELSE field END, '')
                   FOR field IN regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
               ]
               FOR line IN string_split(regexp_replace(f.file_text, '^\x{FEFF}', ''), chr(10))
               IF NOT regexp_full_match(line, '[[:space:]]*')
           ] AS lines
    FROM landing_files f
    LEFT JOIN landing_files m ON m.file_path = f.file_path || '.done'
    WHERE suffix(f.file_path, '.csv')
)

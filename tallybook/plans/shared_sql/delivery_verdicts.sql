-- Whether each usable delivery arrived whole.
SELECT file_path,
       len(body) - len(trailers) - len([line FOR line IN body IF lower(line[list_position(header, 'trx_dt')]) = 'trx_dt'])
           AS posting_lines,
       list_sum(trailers)::BIGINT AS declared_lines,
       CASE WHEN declared_lines = posting_lines THEN 'confirmed'
            WHEN declared_lines IS NOT NULL THEN 'miscounted'
            WHEN len(body[-1]) < len(header) AND NOT regexp_matches(file_text, '\n[[:space:]]*$') THEN 'cut_off'
            WHEN len(body) > 0 AND regexp_full_match(
                regexp_extract_all(',' || string_split(file_text, chr(10))[-1], ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)[-1], '"([^"]|"")*'
            ) THEN 'cut_off'
            ELSE 'unconfirmed' END AS verdict
FROM (
    SELECT *, [
        split_part(line[1], ' ', 1)::BIGINT
        FOR line IN body
        IF len(line) = 1 AND regexp_full_match(line[1], '\d{1,18} rows exported')
    ] AS trailers
    FROM deliveries
    WHERE usable
)

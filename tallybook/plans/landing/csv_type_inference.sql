SELECT file_path, upper(name) AS column_name, count(value) AS value_count,
       CASE WHEN count(value) = 0 THEN 'none'
            WHEN bool_and(whole AND TRY_CAST(value AS INT) IS NOT NULL) FILTER (value IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND TRY_CAST(value AS BIGINT) IS NOT NULL) FILTER (value IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT d.file_path, name, fields[list_position(d.header, name)] AS value, regexp_full_match(value, '[+-]?\d+') AS whole
    FROM deliveries d
    JOIN unnest(['trx_dt', 'trx_iso_cntry_cd', 'dist_id', 'bal_type_id', 'bal_amt']) names(name) ON list_contains(d.header, name)
    LEFT JOIN delivery_lines l ON l.file_path = d.file_path
)
GROUP BY ALL

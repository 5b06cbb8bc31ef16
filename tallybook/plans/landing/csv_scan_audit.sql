SELECT file_path,
       CASE WHEN header IS NULL THEN 'empty' WHEN usable THEN 'ok' ELSE 'missing_column' END AS status,
       CASE WHEN usable THEN len(body) END AS data_lines,
       CASE WHEN usable THEN len([line FOR line IN body IF len(line) < len(header)]) END AS short_lines,
       CASE WHEN usable THEN len([line FOR line IN body IF len(line) > len(header)]) END AS long_lines
FROM deliveries

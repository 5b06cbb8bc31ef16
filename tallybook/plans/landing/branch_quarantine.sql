SELECT file_path, line_no, line, declared, found,
       CASE WHEN declared IS NULL THEN 'no_trailer' WHEN found < declared THEN 'lines_missing' ELSE 'lines_surplus' END AS reason
FROM branch_lines
WHERE declared IS DISTINCT FROM found

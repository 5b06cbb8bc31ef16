-- Every posting of a ready and usable branch delivery, with what its export declares and how many postings that has.
SELECT file_path, header, line_no, line,
       max(trailer) OVER (PARTITION BY file_path, export_no) AS declared,
       count(*) FILTER (trailer IS NULL) OVER (PARTITION BY file_path, export_no) AS found
FROM (
    SELECT *,
           count(trailer) OVER (PARTITION BY file_path ORDER BY line_no DESC) AS export_no,
           first(line) OVER (PARTITION BY file_path ORDER BY line_no) AS header_line
    FROM (
        SELECT *, TRY_CAST(regexp_extract(line, '^(\d{1,12}) rows exported$', 1) AS BIGINT) AS trailer
        FROM (
            SELECT file_path, header, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line
            FROM (SELECT *, string_split(regexp_replace(file_text, '^\x{FEFF}', ''), chr(10)) AS lines FROM branch_deliveries)
            WHERE ready AND usable
        )
        WHERE NOT regexp_full_match(line, '[ \t]*')
    )
)
WHERE line <> header_line
QUALIFY trailer IS NULL

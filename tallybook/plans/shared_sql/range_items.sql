-- The items of every range expression. The owner is a request or a run, as kind says.
WITH pieces AS (
    SELECT kind, owner, generate_subscripts(list, 1)::INT AS pos,
           regexp_replace(unnest(list), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS item
    FROM (
        SELECT 'request' AS kind, request_id AS owner, string_split(range_expr, ',') AS list FROM range_requests
        UNION ALL
        SELECT 'run', run_id, string_split(range_expr, ',') FROM report_runs
    )
), matched AS (
    SELECT *, unnest(regexp_extract(item, '^(\d{4})([MQ])(\d{1,2})(?:(-|\.\.)(\d{4})([MQ])(\d{1,2}))?$',
                                    ['year1', 'unit', 'number1', 'sep', 'year2', 'unit2', 'number2']))
    FROM pieces
), judged AS (
    SELECT *,
           CASE unit WHEN 'M' THEN 12 ELSE 4 END AS per_year,
           CASE unit WHEN 'M' THEN '%04dM%02d' ELSE '%04dQ%d' END AS spelling,
           TRY_CAST(year1 AS INT) AS y1,
           TRY_CAST(number1 AS INT) AS n1,
           coalesce(TRY_CAST(year2 AS INT), y1) AS y2,
           coalesce(TRY_CAST(number2 AS INT), n1) AS n2,
           CASE WHEN unit = '' OR unit2 NOT IN ('', unit) THEN 'malformed'
                WHEN n1 NOT BETWEEN 1 AND per_year OR n2 NOT BETWEEN 1 AND per_year THEN 'out_of_range'
                WHEN (y2, n2) < (y1, n1) THEN 'reversed'
                ELSE 'ok' END AS status
    FROM matched
)
SELECT kind, owner, pos, item, status,
       CASE WHEN status = 'ok' THEN CASE sep WHEN '' THEN 'single' WHEN '-' THEN 'each' ELSE 'span' END END AS form,
       CASE WHEN status = 'ok' THEN CASE unit WHEN 'M' THEN 'month' ELSE 'quarter' END END AS freq,
       CASE WHEN status = 'ok' THEN 12 // per_year END AS months,
       CASE WHEN status = 'ok' THEN y1 * 12 + (n1 - 1) * (12 // per_year) END AS lo_month,
       CASE WHEN status = 'ok' THEN y2 * 12 + n2 * (12 // per_year) - 1 END AS hi_month,
       CASE WHEN status = 'ok' THEN printf(spelling, y1, n1) END AS first_period,
       CASE WHEN status = 'ok' THEN printf(spelling, y2, n2) END AS last_period
FROM judged

WITH labelled AS (
    SELECT *, regexp_extract(regexp_extract(trx_dt, '^[^[:space:]]*'), '(\d+)/\d+/(\d{4})', ['number', 'year']) AS loose
    FROM postings
)
SELECT period, trx_iso_cntry_cd, dist_id, bal_type_id,
       count(*) FILTER (is_old) AS old_rows, coalesce(sum(amount) FILTER (is_old), 0) AS old_total,
       count(*) FILTER (NOT is_old) AS new_rows, coalesce(sum(amount) FILTER (NOT is_old), 0) AS new_total
FROM (
    SELECT *, loose.year || 'M' || lpad(loose.number, 2, '0') AS period, true AS is_old FROM labelled
    UNION ALL
    SELECT *, month, false FROM labelled
)
WHERE period IS NOT NULL
GROUP BY ALL
HAVING old_rows <> new_rows OR old_total <> new_total

-- Every ledger row with its date, periods and amount. What cannot be read is null.
SELECT *,
       year(trx_date) * 12 + month(trx_date) - 1 AS month_index,
       printf('%04dM%02d', year(trx_date), month(trx_date)) AS month,
       printf('%04dQ%d', year(trx_date), quarter(trx_date)) AS quarter
FROM (
    SELECT * EXCLUDE (written),
           CASE WHEN written.y <> '0000' THEN TRY_CAST(concat_ws('-', written.y, written.m, written.d) AS DATE) END AS trx_date,
           CASE WHEN regexp_full_match(bal_amt, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
                THEN TRY_CAST(bal_amt AS DECIMAL(28, 6)) END AS amount
    FROM (
        SELECT *, regexp_extract(trx_dt, '^[[:space:]]*(\d{1,2})/(\d{1,2})/(\d{4})(?:\D|$)', ['m', 'd', 'y']) AS written
        FROM ledger
    )
)

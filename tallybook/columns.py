"""Column names and data types shared by all ledgers."""

COUNTRY = "trx_iso_cntry_cd"
DISTRIBUTOR = "dist_id"
BALANCE_TYPE = "bal_type_id"

# Composite key of an account. Its columns are compared with exact, null-safe equality.
ACCOUNT_KEYS = (COUNTRY, DISTRIBUTOR, BALANCE_TYPE)

# Required ledger columns. Any other columns are passed through.
LEDGER_COLUMNS = ("trx_dt", *ACCOUNT_KEYS, "bal_amt")

# Partition column of a typed ledger table, holding the label of the posting's month.
MONTH_PARTITION = "trx_month"

AMOUNT_TYPE = "decimal(28,6)"
SUM_TYPE = "decimal(38,6)"
CENTS_TYPE = "decimal(38,2)"

"""Data quality checks that catch problems in CSV deliveries before they reach a report.

``deliveries`` arguments have a ``body`` and the columns from :func:`~tallybook.operators.deliveries.with_layout`.
A large file may span several rows, one per block.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    extract,
    get,
    isnotnull,
    lit,
    lower,
    make_dt_interval,
    nullif,
    posexplode,
    regexp_extract,
    sha2,
    struct,
    substring_index,
    try_element_at,
    try_sum,
    upper,
    when,
)

from tallybook.columns import LEDGER_COLUMNS
from tallybook.functions.csv_fields import field_text, parse_line_fields
from tallybook.functions.dates import timestamp_ntz_literal
from tallybook.functions.money import coalesce_zero, sum_or_zero
from tallybook.functions.text import EXPONENT_PATTERN, NUMBER_PATTERN
from tallybook.operators.deliveries import (
    STATUS_OK,
    parse_ledger_lines,
    build_manifest,
    parse_stored_deliveries,
    with_fields,
    with_layout,
)
from tallybook.operators.postings import dated_postings
from tallybook.skew import look_up
from tallybook.storage.scratch import materialize

# Candidate types for schema inference, narrowest first.
_TYPES = ("none", "int", "bigint", "double", "string")

# Matches the trailer line that some senders append to a file.
_TRAILER_PATTERN = r"^(\d{1,18}) rows exported\z"


def scan_audit(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's ``status`` and, if valid, its counts of all lines and of those with the wrong field count."""
    is_valid = col("status") == STATUS_OK
    field_count_diff = col("surplus")
    counts = {
        "data_lines": F.count(field_count_diff),
        "short_lines": count_if(field_count_diff < 0),
        "long_lines": count_if(field_count_diff > 0),
    }
    return (
        with_fields(
            deliveries.withColumn("body", when(is_valid, col("body")).otherwise(""))
        )
        .withColumn("surplus", array_size("fields") - col("field_count"))
        .groupBy("file_path", "status")
        .agg(*(when(is_valid, count).alias(name) for name, count in counts.items()))
    )


def completeness(deliveries: DataFrame) -> DataFrame:
    """Check whether each valid delivery is complete.

    ``posting_lines`` counts lines excluding trailers and repeated headers; ``declared_lines`` is the sum of the trailer
    counts. With a trailer, the ``verdict`` is ``confirmed`` or ``miscounted``. Without one, it is ``cut_off`` if the
    file ends inside a quoted field or partway through a line with too few fields, and ``unconfirmed`` otherwise.
    This check uses file-level totals; :mod:`~tallybook.operators.trailers` validates each export in a file separately.
    """
    field_count = array_size("fields")
    declared_count = col("declared")
    trailer_count = regexp_extract(field_text(get("fields", 0)), _TRAILER_PATTERN, 1)
    date_field = field_text(get("fields", "positions.trx_dt"))
    is_posting = (
        field_count.isNotNull()
        & declared_count.isNull()
        & ~lower(date_field).eqNullSafe("trx_dt")
    )
    verdict = (
        when(col("declared_lines") == col("posting_lines"), "confirmed")
        .when(isnotnull("declared_lines"), "miscounted")
        .when(col("ends_short"), "cut_off")
        .otherwise("unconfirmed")
    )
    tail_fields = parse_line_fields(substring_index("body", "\n", -1))
    in_quotes = try_element_at(tail_fields, lit(-1)).rlike(r'^"[^"]*+(?:""[^"]*+)*+\z')
    valid = deliveries.filter(col("status") == STATUS_OK)
    return (
        with_fields(
            valid.withColumn(
                "ends_short", (array_size(tail_fields) < col("field_count")) | in_quotes
            )
        )
        .withColumn(
            "declared",
            when(field_count == 1, nullif(trailer_count, lit("")).cast("long")),
        )
        .groupBy("file_path")
        .agg(
            count_if(is_posting).alias("posting_lines"),
            try_sum(declared_count).alias("declared_lines"),
            bool_or("ends_short").alias("ends_short"),
        )
        .select(
            "file_path", "posting_lines", "declared_lines", verdict.alias("verdict")
        )
    )


def infer_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each delivery and each ledger column in its header.

    This identifies files whose ids or amounts would be read as strings under schema inference.
    """
    positions = array(*(f"positions.{name}" for name in LEDGER_COLUMNS))
    values = (
        with_fields(deliveries)
        .select(
            "file_path", "fields", posexplode(positions).alias("column_no", "position")
        )
        .filter(col("position") >= 0)
        .select(
            "file_path",
            "column_no",
            field_text(get("fields", "position")).alias("value"),
        )
    )
    value, int_value = col("value"), col("whole")
    values = values.withColumn(
        "whole",
        when(value.rlike(r"^[+-]?0*\d{1,19}\z"), value.try_cast("decimal(19,0)")),
    )
    type_index = (
        when(value.isNull(), _TYPES.index("none"))
        .when(int_value.between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(int_value.between(-(2**63), 2**63 - 1), _TYPES.index("bigint"))
        .when(
            value.rlike(rf"^{NUMBER_PATTERN}(?:{EXPONENT_PATTERN})?\z"),
            _TYPES.index("double"),
        )
        .otherwise(_TYPES.index("string"))
    )
    return (
        values.groupBy("file_path", "column_no")
        .agg(F.count(value).alias("value_count"), F.max(type_index).alias("width"))
        .select(
            "file_path",
            upper(get(lit(list(LEDGER_COLUMNS)), "column_no")).alias("column_name"),
            "value_count",
            get(lit(list(_TYPES)), "width").alias("inferred_type"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the ready deliveries in ``files`` whose content duplicates an earlier delivery at ``original_path``.

    Files are compared by SHA-256 digest, so no file content is shuffled.
    """
    text = col("file_text")
    digests = files.select(
        "file_path", "modified_at", when(text != "", sha2(text, 256)).alias("digest")
    )
    ready = build_manifest(digests).filter(col("ready") & isnotnull("digest"))
    ready = materialize(ready.select("file_path", "modified_at", "digest"))
    earliest = F.min(struct("modified_at", "file_path"))
    originals = (
        ready.groupBy("digest")
        .agg(earliest["file_path"].alias("original_path"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = look_up(ready, materialize(originals), ["digest"]).filter(
        col("file_path") != col("original_path")
    )
    return duplicates.select("file_path", "original_path", "copies")


def find_overdue_deliveries(
    files: DataFrame, as_of: date, max_wait_hours: int = 24
) -> DataFrame:
    """Return the deliveries in ``files`` that had waited more than ``max_wait_hours`` for their marker by ``as_of``.

    ``marked_at`` is null if the marker had not yet arrived. ``posting_count`` and ``amount_sum`` cover the dated
    postings that were missing from reports during the delay.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    wait_time = coalesce("marked_at", as_of_ts) - col("modified_at")
    overdue = (
        build_manifest(
            files.select("file_path", "modified_at").filter(
                col("modified_at") < as_of_ts
            )
        )
        .withColumnRenamed("marker_modified_at", "marked_at")
        .filter(wait_time > make_dt_interval(hours=lit(max_wait_hours)))
        .select(
            "file_path",
            "modified_at",
            "marked_at",
            extract(lit("DAY"), wait_time).alias("days_waited"),
        )
    )
    # Aggregate every file before the join to keep file contents out of the shuffle.
    valid = with_layout(parse_stored_deliveries(files)).filter(
        col("status") == STATUS_OK
    )
    totals = (
        dated_postings(parse_ledger_lines(valid))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("posting_count"),
            sum_or_zero("amount").alias("amount_sum"),
        )
    )
    return overdue.join(totals, "file_path", "left").withColumns(
        {name: coalesce_zero(name) for name in totals.columns[1:]}
    )

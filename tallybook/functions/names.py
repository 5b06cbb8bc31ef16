"""Build and parse report folder names: ``<prefix>_<mode>_<FREQ>-<period>_<run time as MM.dd.yyyy-HHmmss.SSS>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    format_string,
    hour,
    lit,
    minute,
    month,
    regexp_extract,
    regexp_replace,
    second,
    struct,
    when,
    year,
)

DEFAULT_PREFIX = "BAL"

# Report modes as they appear in folder names.
LAST = "last"
UPTO = "upto"
ALL = "all"
RANGE = "Range"

_REPORT_NAME_PATTERN = (
    rf"(?s)^(.*)_({LAST}|{UPTO}|{ALL}|{RANGE})_(?:MONTH|QUARTER)-([\dMQ.]+)"
    r"_(\d\d)\.(\d\d)\.(\d{4})-(\d\d)(\d\d)(\d\d\.\d{3})\z"
)


def format_run_timestamp(run_time: Column) -> Column:
    """Format ``run_time`` as a folder name suffix, truncated to milliseconds."""
    # date_format would convert through the session time zone and shift a time that falls in a DST gap.
    extractors = (month, dayofmonth, year, hour, minute, second)
    millis = (F.extract(lit("SECOND"), run_time) * 1000).cast("int") % 1000
    return format_string(
        "%02d.%02d.%04d-%02d%02d%02d.%03d",
        *(extract(run_time) for extract in extractors),
        millis,
    )


def build_report_name(
    prefix: Column, mode: Column, period: Column, run_time: Column
) -> Column:
    """Build a report's folder name. A null ``prefix`` falls back to ``DEFAULT_PREFIX``."""
    freq = when(period.contains("M"), "_MONTH-").otherwise("_QUARTER-")
    prefix = coalesce(prefix, lit(DEFAULT_PREFIX))
    return concat(
        prefix, lit("_"), mode, freq, period, lit("_"), format_run_timestamp(run_time)
    )


def parse_report_name(name: Column) -> Column:
    """Parse ``name`` into a struct of ``prefix``, ``mode``, ``period`` and ``run_at``, or null if it does not match."""
    parts = struct(
        regexp_extract(name, _REPORT_NAME_PATTERN, 1).alias("prefix"),
        regexp_extract(name, _REPORT_NAME_PATTERN, 2).alias("mode"),
        regexp_extract(name, _REPORT_NAME_PATTERN, 3).alias("period"),
        regexp_replace(name, _REPORT_NAME_PATTERN, "$6-$4-$5 $7:$8:$9")
        .try_cast("timestamp_ntz")
        .alias("run_at"),
    )
    return when(name.rlike(_REPORT_NAME_PATTERN), parts)

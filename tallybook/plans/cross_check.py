"""Load the independent DuckDB reference SQL that defines each standard query's expected result."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# Views available to the reference SQL, in dependency order: each uses only base tables and earlier views.
_SHARED_VIEWS = (
    "winning_corrections",
    "corrected_ledger",
    "closing_corrections",
    "closing_ledger",
    "deliveries",
    "delivery_lines",
    "delivered_ledger",
    "delivery_verdicts",
    "branch_deliveries",
    "branch_verdicts",
    "branch_lines",
    "verified_ledger",
    "postings",
    "verified_postings",
    "corrected_postings",
    "closing_postings",
    "delivered_postings",
    "range_items",
    "range_windows",
    "checked_runs",
    "run_reports",
    "run_log",
)

# Views that reuse another view's SQL with a different source: (base view, base source, replacement source).
_REUSED_VIEWS = {
    "branch_deliveries": ("deliveries", "landing_files", "branch_files"),
    "branch_verdicts": ("delivery_verdicts", "deliveries", "branch_deliveries"),
    **{
        f"{kind}_postings": ("postings", "ledger", f"{kind}_ledger")
        for kind in ("verified", "corrected", "closing", "delivered")
    },
}
_SHARED_DIR = Path(__file__).parent / "shared_sql"


def get_sql_path(query: Callable) -> Path:
    """Return the path of the reference SQL file for ``query``. The file may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_cross_check_sql(query: Callable) -> str:
    """Return the reference SQL for ``query`` as one self-contained statement over the base tables."""
    return with_shared_views(get_sql_path(query).read_text())


def with_shared_views(sql: str) -> str:
    """Prepend the shared views that ``sql`` depends on as CTEs."""
    statement = f"SELECT * FROM (\n{sql})"
    ctes: list[str] = []
    for name in reversed(_SHARED_VIEWS):
        if re.search(rf"(?i:FROM|JOIN) {name}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS (\n{_read_view_sql(name)})")
    return f"WITH {', '.join(ctes)}\n{statement}" if ctes else statement


def _read_view_sql(name: str) -> str:
    if name in _REUSED_VIEWS:
        base_view, base_source, replacement_source = _REUSED_VIEWS[name]
        return re.sub(
            rf"(FROM|JOIN) {base_source}\b",
            rf"\1 {replacement_source}",
            _read_view_sql(base_view),
        )
    return (_SHARED_DIR / f"{name}.sql").read_text()

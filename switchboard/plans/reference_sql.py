"""DuckDB SQL that restates what a job returns, used to cross-check the Spark jobs.

Each ``NAME.sql`` file of this folder holds the final SELECT of one job; it
runs after the common tables of ``cleaned_feeds.sql`` (cleaned calls and
abandons).  The SQL reads the stored tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def cleaned_feeds_sql(as_of: str | None = None, default_type: str = "retail") -> str:
    """Common tables ``calls`` and ``abandoned``; ``as_of`` replays a past report date."""
    sql = _text("cleaned_feeds").replace("@DEFAULT_TYPE@", f"'{default_type}'")
    if as_of is None:
        return (sql.replace("@CALLS_FILTER@", "TRUE")
                .replace("@ANCHOR@", "max(CAST(call_start AS DATE))")
                .replace("@ABANDONED_FILTER@", "TRUE"))
    day = f"DATE '{as_of}'"
    return (sql.replace("@CALLS_FILTER@", f"CAST(call_start AS DATE) <= {day}")
            .replace("@ANCHOR@", f"any_value({day})")
            .replace("@ABANDONED_FILTER@", f"CAST(b.call_start AS DATE) <= {day}"))


def reference_sql(name: str, **params) -> str:
    """The full DuckDB query of job ``name``."""
    body = _text(name).replace("@FIXED_WIDTH_LINES@", _text("fixed_width_lines").replace("--STANDALONE", ""))
    if body.lstrip().upper().startswith("--STANDALONE"):
        return body
    body = body.replace("@REPORT_FIGURES@", _text("report_figures"))
    return cleaned_feeds_sql(params.get("as_of"), params.get("default_type", "retail")) + "\n" + body

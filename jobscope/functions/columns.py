"""Row-level expressions on the raw posting strings.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and work the same on tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading calendar date: optional spaces, then 4-digit year, 1-2 digit month and day.
LEADING_DATE_PATTERN = r"^ *(\d{4}-\d{1,2}-\d{1,2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_date(c: str | Column) -> Column:
    """Date of the leading ``yyyy-M-d`` of a string, or NULL.

    Time and zone after the date are ignored. Text without that prefix
    ('2024', 'n/a', '07/14/2023') and impossible dates ('2024-02-30') give NULL
    instead of failing the query.
    """
    return F.regexp_extract(_col(c), LEADING_DATE_PATTERN, 1).try_cast("date")


def duration_days(first_seen: str | Column = "first_seen",
                  last_processed: str | Column = "last_processed_time") -> Column:
    """Signed days from the first sighting to the last processing; NULL if either date is."""
    return F.datediff(leading_date(last_processed), leading_date(first_seen))


def is_open(c: str | Column = "is_being_worked", values: tuple[str, ...] = ("t",)) -> Column:
    """True when the status flag is exactly one of ``values``; NULL counts as not open."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def is_remote(location: str | Column = "job_location", job_type: str | Column = "job_type") -> Column:
    """True when the location or the job type contains 'remote' in any case."""
    loc = F.coalesce(F.lower(_col(location)).contains("remote"), F.lit(False))
    typ = F.coalesce(F.lower(_col(job_type)).contains("remote"), F.lit(False))
    return loc | typ


def has_location(c: str | Column = "job_location") -> Column:
    """Location present and not made only of spaces (a tab still counts as text).

    Written as ``IS NOT NULL AND ...`` so that the null test reaches the scan;
    the result is never NULL because ``false AND NULL`` is false.
    """
    return _col(c).isNotNull() & (F.btrim(_col(c), F.lit(" ")) != "")


def avg_as_float(c: str | Column) -> Column:
    """Mean in double precision, narrowed to float as the summaries store it."""
    return F.avg(_col(c)).cast("float")


def fold_name(c: str | Column) -> Column:
    """Lower case, outer spaces removed and inner runs of spaces reduced to one."""
    return F.regexp_replace(F.btrim(F.lower(_col(c)), F.lit(" ")), " +", " ")


def split_skills(c: str | Column = "job_skills") -> Column:
    """Every comma-separated piece of a skills list, verbatim; empty pieces kept."""
    return F.split(_col(c), ",", -1)


def format_two_decimals(c: str | Column, missing: str = "N/A") -> Column:
    """Display text of a float: its shortest decimal form rounded half up to two places.

    A NULL value gives ``missing``.
    """
    shortest = _col(c).cast("string").try_cast("decimal(38,10)")
    return F.coalesce(F.round(shortest, 2).try_cast("decimal(38,2)").cast("string"), F.lit(missing))

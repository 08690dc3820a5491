"""Display-ready reports and keyed lookups over the published summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import format_two_decimals
from jobscope.operators.geo import CITY_FEATURES_SQL, LOCATION_HEAT_MAP_SQL
from jobscope.operators.trends import MONTH_COLUMNS, YEAR_FEATURES_SQL

HEAT_MAP_METRICS = ["job_count", "avg_duration_days", "remote_job_count", "unique_companies", "top_job_type"]
HEAT_MAP_COLUMNS = ["job_count", "avg_duration_days", "remote_job_count", "unique_companies",
                    "top_job_type", "most_common_job_type"]


def requested(postings: DataFrame, requests: DataFrame) -> DataFrame:
    """The postings of locations that are asked for, so that a lookup aggregates no others."""
    return postings.join(requests.select(F.col("location").alias("job_location")).distinct(), "job_location", "left_semi")


def lookup_locations(heat_map: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each request from the heat map by exact key; non-ok rows carry NULL metrics.

    Status is 'invalid' for a NULL or empty request, 'ok' for an exact key
    match and 'not_found' otherwise.

    The heat map has one row per key, so the left join never multiplies
    requests; many requests for one hot location are a skew that adaptive
    execution splits.
    """
    hm = heat_map.select(F.col("location_key"), *HEAT_MAP_COLUMNS, F.lit(True).alias("_matched"))
    joined = requests.join(hm, requests["location"] == hm["location_key"], "left")
    ok = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(
        "request_id", "location",
        F.when(F.col("location").isNull() | (F.col("location") == ""), F.lit("invalid"))
         .when(ok, F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        *[F.col(c) for c in HEAT_MAP_COLUMNS])


def _display() -> list:
    """The five heat-map metrics as display text."""
    return [
        F.col("job_count").cast("string").alias("job_count"),
        format_two_decimals("avg_duration_days").alias("avg_duration_days"),
        F.col("remote_job_count").cast("string").alias("remote_job_count"),
        F.col("unique_companies").cast("string").alias("unique_companies"),
        F.col("top_job_type").alias("top_job_type"),
    ]


def location_report(heat_map: DataFrame) -> DataFrame:
    """Five labelled display values per location."""
    shown = heat_map.select("location_key", *_display())
    return shown.unpivot("location_key", HEAT_MAP_METRICS, "metric", "value")


def city_report(city_features: DataFrame) -> DataFrame:
    """Open jobs, total jobs and mean duration per city as labelled display rows."""
    shown = city_features.select(
        "search_city", F.col("open_count").cast("string").alias("open_count"),
        F.col("total_count").cast("string").alias("total_count"),
        format_two_decimals("avg_duration_days").alias("avg_duration_days"))
    return shown.unpivot("search_city", ["open_count", "total_count", "avg_duration_days"], "metric", "value")


def yearly_report(year_features: DataFrame) -> DataFrame:
    """One (year, month, avg_duration_days) row per month of every year row, empty months kept."""
    months = F.array(*[F.struct(F.lit(m).alias("month"), F.col(c).alias("avg_duration_days"))
                       for m, c in zip(range(1, 13), MONTH_COLUMNS)])
    return year_features.select("year", F.inline(months))


def location_request_reports(heat_map: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request validated, looked up and rendered as display values."""
    answered = lookup_locations(heat_map, requests)
    ok = F.col("status") == "ok"
    return answered.select("request_id", "location", "status",
                           *[F.when(ok, c).alias(name) for c, name in zip(_display(), HEAT_MAP_METRICS)])


def _display_sql(x: str) -> str:
    """DuckDB text of a float rounded half up to two decimals from its shortest form, or 'N/A'."""
    return (f"coalesce(CAST(CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR),"
            f" 'N/A')")


LOCATION_REPORT_SQL = (
    "WITH hm AS (" + LOCATION_HEAT_MAP_SQL + ") "
    "SELECT location_key, 'job_count' AS metric, CAST(job_count AS VARCHAR) AS value FROM hm "
    "UNION ALL SELECT location_key, 'avg_duration_days', " + _display_sql("avg_duration_days") + " FROM hm "
    "UNION ALL SELECT location_key, 'remote_job_count', CAST(remote_job_count AS VARCHAR) FROM hm "
    "UNION ALL SELECT location_key, 'unique_companies', CAST(unique_companies AS VARCHAR) FROM hm "
    "UNION ALL SELECT location_key, 'top_job_type', top_job_type FROM hm"
)

CITY_REPORT_SQL = (
    "WITH c AS (" + CITY_FEATURES_SQL + ") "
    "SELECT search_city, 'open_count' AS metric, CAST(open_count AS VARCHAR) AS value FROM c "
    "UNION ALL SELECT search_city, 'total_count', CAST(total_count AS VARCHAR) FROM c "
    "UNION ALL SELECT search_city, 'avg_duration_days', " + _display_sql("avg_duration_days") + " FROM c"
)

YEARLY_REPORT_SQL = (
    "WITH y AS (" + YEAR_FEATURES_SQL + ") "
    + " UNION ALL ".join(f"SELECT year, {m} AS month, {c} AS avg_duration_days FROM y"
                         for m, c in zip(range(1, 13), MONTH_COLUMNS))
)

_LOOKUP = (
    "WITH hm AS (" + LOCATION_HEAT_MAP_SQL + "), a AS ("
    "SELECT r.request_id, r.location, CASE WHEN r.location IS NULL OR r.location = '' THEN 'invalid' "
    "WHEN hm.location_key IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status, hm.* "
    "FROM location_requests r LEFT JOIN hm ON r.location = hm.location_key) "
)

LOCATION_LOOKUP_SQL = (
    _LOOKUP + "SELECT request_id, location, status, " + ", ".join(HEAT_MAP_COLUMNS) + " FROM a"
)

LOCATION_REQUEST_REPORTS_SQL = (
    _LOOKUP + "SELECT request_id, location, status, "
    "CASE WHEN status = 'ok' THEN CAST(job_count AS VARCHAR) END, "
    "CASE WHEN status = 'ok' THEN " + _display_sql("avg_duration_days") + " END, "
    "CASE WHEN status = 'ok' THEN CAST(remote_job_count AS VARCHAR) END, "
    "CASE WHEN status = 'ok' THEN CAST(unique_companies AS VARCHAR) END, "
    "CASE WHEN status = 'ok' THEN top_job_type END FROM a"
)

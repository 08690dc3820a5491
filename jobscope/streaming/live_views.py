"""Summaries of batch plus live postings, kept current by deltas after every micro-batch.

A summary is described by parts: each part groups postings rows by some keys
and sums per-row values (a row count, a duration sum, a flag count). Such sums
can be corrected: when a micro-batch changes some postings, their rows as they
were before the batch are subtracted and their rows after it are added. Only
the keys the batch touched are read from the postings, the store and the cell
log, and the parts are small tables bounded by the vocabularies (locations,
companies, job types), not by the number of postings. The published summary
is derived from the parts after each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions import duration_days, has_location, is_remote
from jobscope.operators.store import current_postings
from jobscope.sources.fs import child_dirs, exists
from jobscope.sources.tables import write_batch_once
from jobscope.streaming.ingest import IngestLayout, live_store


@dataclass(frozen=True)
class Part:
    """Rows passing ``where``, grouped by ``keys``, with per-row ``values`` summed; ``count`` is the row count."""

    keys: list[str]
    where: Column
    values: dict[str, Column]
    count: str = "n"


@dataclass(frozen=True)
class DeltaSummary:
    parts: dict[str, Part]
    finalize: Callable[[dict[str, DataFrame]], DataFrame]
    keys: list[str] = field(default_factory=list)


def contributions(rows: DataFrame, part: Part, sign: Column | None = None) -> DataFrame:
    """Sum of a part's values per key over ``rows``, each row weighted by ``sign`` (1 when absent)."""
    s = sign if sign is not None else F.lit(1)
    return (rows.filter(part.where).select(*part.keys, s.alias("_sign"), *[v.alias(k) for k, v in part.values.items()])
            .groupBy(*part.keys)
            .agg(*[F.sum(F.col(k) * F.col("_sign")).cast("bigint").alias(k) for k in part.values]))


def apply_delta(current: DataFrame, delta: DataFrame, part: Part) -> DataFrame:
    """Add a delta to a part; groups whose row count falls to zero disappear."""
    cond = None
    for k in part.keys:
        c = F.col(f"c.{k}").eqNullSafe(F.col(f"d.{k}"))
        cond = c if cond is None else cond & c
    joined = current.alias("c").join(delta.alias("d"), cond, "full_outer")
    return (joined.select(*[F.coalesce(F.col(f"c.{k}"), F.col(f"d.{k}")).alias(k) for k in part.keys],
                          *[(F.coalesce(F.col(f"c.{v}"), F.lit(0)) + F.coalesce(F.col(f"d.{v}"), F.lit(0))).alias(v)
                            for v in part.values])
            .filter(F.col(part.count) != 0))


def _one(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def _heat_map_parts() -> dict[str, Part]:
    dur = duration_days()
    located = has_location("job_location")
    return {
        "locations": Part(["job_location"], located,
                          {"n": F.lit(1), "dur_sum": F.coalesce(dur, F.lit(0)), "dur_n": _one(dur.isNotNull()),
                           "remote": _one(is_remote())}),
        "companies": Part(["job_location", "company"], located & F.col("company").isNotNull(), {"n": F.lit(1)}),
        "job_types": Part(["job_location", "job_type"], located & F.col("job_type").isNotNull(), {"n": F.lit(1)}),
    }


def _heat_map_from_parts(parts: dict[str, DataFrame]) -> DataFrame:
    companies = parts["companies"].groupBy("job_location").agg(F.count(F.lit(1)).alias("unique_companies"))
    types = parts["job_types"].groupBy("job_location").agg(
        F.max("job_type").alias("top_job_type"),
        F.min_by("job_type", F.struct((-F.col("n")).alias("neg_n"), F.col("job_type"))).alias("most_common_job_type"))
    return (parts["locations"].join(companies, "job_location", "left").join(types, "job_location", "left")
            .select(F.col("job_location").alias("location_key"), F.col("n").alias("job_count"),
                    F.when(F.col("dur_n") > 0, F.col("dur_sum") / F.col("dur_n")).cast("float")
                    .alias("avg_duration_days"),
                    F.col("remote").alias("remote_job_count"),
                    F.coalesce("unique_companies", F.lit(0)).cast("bigint").alias("unique_companies"),
                    F.coalesce("top_job_type", F.lit("UNKNOWN")).alias("top_job_type"),
                    F.coalesce("most_common_job_type", F.lit("UNKNOWN")).alias("most_common_job_type")))


def heat_map_summary() -> DeltaSummary:
    """The location heat map as delta-maintained parts."""
    return DeltaSummary(_heat_map_parts(), _heat_map_from_parts, ["location_key"])


def company_level_summary() -> DeltaSummary:
    """Postings per (job_level, company) as one delta-maintained part."""
    part = Part(["job_level", "company"], F.col("job_level").isNotNull() & F.col("company").isNotNull(),
                {"n": F.lit(1)})
    return DeltaSummary({"pairs": part},
                        lambda p: p["pairs"].select("job_level", "company", F.col("n").alias("total_job_postings")),
                        ["job_level", "company"])


def latest_before(spark: SparkSession, path: str, batch_id: int) -> str | None:
    """The ``batch_id=M`` folder under ``path`` with the largest M below ``batch_id``."""
    ids = [int(n.split("=", 1)[1]) for n in child_dirs(spark, path)
           if n.startswith("batch_id=") and exists(spark, f"{path}/{n}/_SUCCESS")]
    earlier = [i for i in ids if i < batch_id]
    return f"{path}/batch_id={max(earlier)}" if earlier else None


def _write_part(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    write_batch_once(df, target)
    return spark.read.parquet(target)


def refresh_after_batch(spark: SparkSession, summary: DeltaSummary, view_dir: str, batch_id: int,
                        postings: DataFrame, store: DataFrame, layout: IngestLayout) -> DataFrame:
    """Bring a summary up to date with micro-batch ``batch_id`` and publish it to ``view_dir/batch_id=N``.

    The parts of the last earlier batch are read back and corrected with the
    rows of the keys this batch touched, as they were before it and as they
    are after it; the live store of those keys is read from the latest
    snapshot and the cells after it. Without earlier parts (the first batch,
    or a new view on an existing ingest) the parts are computed once in full.
    Re-running a batch rewrites its own folders from the same earlier parts.
    """
    previous = {name: latest_before(spark, f"{view_dir}/parts/{name}", batch_id) for name in summary.parts}
    part_dir = {name: f"{view_dir}/parts/{name}/batch_id={batch_id}" for name in summary.parts}
    cached = []
    try:
        if any(p is None for p in previous.values()):
            rows = current_postings(postings, live_store(spark, store, layout, batch_id)).persist()
            cached.append(rows)
            parts = {name: _write_part(spark, contributions(rows, part), part_dir[name])
                     for name, part in summary.parts.items()}
        else:
            touched = (spark.read.parquet(f"{layout.cells}/batch_id={batch_id}")
                       .select("job_link").distinct())
            postings_t = postings.join(touched, "job_link", "left_semi")
            # Both hold only the rows of the touched keys and are read once per part.
            before = current_postings(postings_t, live_store(spark, store, layout, batch_id - 1, touched)).persist()
            after = current_postings(postings_t, live_store(spark, store, layout, batch_id, touched)).persist()
            cached += [before, after]
            parts = {}
            for name, part in summary.parts.items():
                delta = contributions(before, part, F.lit(-1)).unionByName(contributions(after, part, F.lit(1)))
                delta = delta.groupBy(*part.keys).agg(*[F.sum(v).alias(v) for v in part.values])
                parts[name] = _write_part(spark, apply_delta(spark.read.parquet(previous[name]), delta, part),
                                          part_dir[name])
        target = f"{view_dir}/batch_id={batch_id}"
        write_batch_once(summary.finalize(parts), target, sort_cols=summary.keys)
        return spark.read.parquet(target)
    finally:
        for df in cached:
            df.unpersist()

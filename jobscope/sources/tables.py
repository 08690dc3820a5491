"""Batch tables: raw exports, warehouse copies and published summaries.

Exports are read with fixed string schemas, never inferred ones. Warehouse and
summary tables are columnar, so later scans read only the columns a query needs
and skip row groups by the filters Catalyst pushes into them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.schemas import POSTING_COLUMNS, POSTINGS_SCHEMA, SKILLS_SCHEMA, STORE_SCHEMA


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Scan a columnar table (parquet or orc)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_postings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Postings with the fixed 14-column string schema."""
    return read_table(spark, path, fmt, POSTINGS_SCHEMA).select(*POSTING_COLUMNS)


def read_skills(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Skills lists with the fixed two-column string schema."""
    return read_table(spark, path, fmt, SKILLS_SCHEMA).select("job_link", "job_skills")


def read_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The live postings store: job_link, the 13 posting fields and ``extra``."""
    return read_table(spark, path, fmt, STORE_SCHEMA)


def _read_csv(spark: SparkSession, path: str, schema, columns: Sequence[str], escape: str,
              empty_as_null: bool) -> DataFrame:
    df = (spark.read.schema(schema)
          .option("header", "true").option("quote", '"').option("escape", escape)
          .option("mode", "PERMISSIVE").csv(path))
    if not empty_as_null:
        # The export writes an empty field for an empty value, and a short row
        # leaves its last fields empty: both read as ''.
        df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    return df


def read_postings_csv(spark: SparkSession, path: str, escape: str = '"',
                      empty_as_null: bool = False) -> DataFrame:
    """Raw postings CSV: header line, comma separator, '"' quotes, 14 string columns."""
    return _read_csv(spark, path, POSTINGS_SCHEMA, POSTING_COLUMNS, escape, empty_as_null)


def read_skills_csv(spark: SparkSession, path: str, escape: str = '"',
                    empty_as_null: bool = False) -> DataFrame:
    """Raw skills CSV; the list column holds quoted commas."""
    return _read_csv(spark, path, SKILLS_SCHEMA, ["job_link", "job_skills"], escape, empty_as_null)


def _next_version(spark: SparkSession, table_dir: str) -> str:
    from jobscope.sources.fs import child_dirs

    versions = [int(n[2:]) for n in child_dirs(spark, table_dir) if n.startswith("v=") and n[2:].isdigit()]
    return f"{table_dir}/v={max(versions, default=0) + 1}"


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a versioned table: its newest completed ``v=N`` folder."""
    current = latest_version(spark, table_dir)
    if current is None:
        raise FileNotFoundError(f"no completed version under {table_dir}")
    return spark.read.format(fmt).load(current)


def _write_new_version(df: DataFrame, table_dir: str, fmt: str, sort_cols: Sequence | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table and scan it back.

    A new version is written beside the old ones, never over them: readers of
    the previous version keep a consistent table, and nothing the job did not
    write itself is removed. The newest completed version is the table.
    """
    spark = df.sparkSession
    target = _next_version(spark, table_dir)
    out = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols) if sort_cols else df
    out.write.mode("errorifexists").format(fmt).save(target)
    return spark.read.format(fmt).load(target)


def load_columnar(df: DataFrame, path: str, fmt: str = "orc") -> DataFrame:
    """Replace the warehouse table at ``path`` with the rows of ``df``, unchanged.

    The rows become a new version of the table, so a rerun replaces the
    content readers see. The returned frame scans the written version.
    """
    return _write_new_version(df, path, fmt)


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store a derived table as a new version, replacing the one readers see, and scan it back."""
    return _write_new_version(df, path, fmt)


def materialize_parts(df: DataFrame, path: str, by: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as a new version with a sub-table ``by=value`` for each value of that column, in one pass.

    A filter on the column reads only the sub-tables that it allows.
    """
    target = _next_version(df.sparkSession, path)
    df.write.mode("errorifexists").partitionBy(by).format(fmt).save(target)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(target)


def publish_summary(df: DataFrame, path: str, keys: Sequence[str],
                    order: Sequence | None = None, fmt: str = "parquet") -> DataFrame:
    """Publish a keyed summary as the table's new version, replacing the previous one for readers.

    Rows are range-partitioned and sorted by the key (or by ``order``), so that
    a lookup by key reads only the files and row groups whose min/max cover it.
    """
    sort_cols = list(order) if order else [F.col(k) for k in keys]
    return _write_new_version(df, path, fmt, sort_cols)


def write_batch_once(df: DataFrame, path: str, fmt: str = "parquet", sort_cols: Sequence | None = None,
                     partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's output to its own folder, once.

    A batch run again after a restart produces the same rows, so a folder
    already completed by an earlier attempt is kept as it is; an incomplete
    one, left by an attempt of the same batch that failed, is replaced.
    ``sort_cols`` range-partitions and sorts the rows as a published summary;
    ``partition_by`` gives each value of those columns a folder of its own.
    """
    from jobscope.sources.fs import exists

    if exists(df.sparkSession, f"{path}/_SUCCESS"):
        # The rows still flow through, into the no-op sink: a stateful streaming
        # stage upstream commits its state only once it has processed the whole batch.
        df.write.format("noop").mode("overwrite").save()
        return
    out = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols) if sort_cols else df
    out.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(path)


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed merge: new keys added, matching keys updated per column where the update is not NULL.

    Keys match NULL-safely, so a NULL key is a key like any other. Keys with
    no update keep their row unchanged.
    """
    cur, upd = current.alias("cur"), updates.alias("upd")
    cond = None
    for k in keys:
        c = F.col(f"cur.{k}").eqNullSafe(F.col(f"upd.{k}"))
        cond = c if cond is None else cond & c
    value_cols = [F.coalesce(F.col(f"upd.{c}"), F.col(f"cur.{c}")).alias(c)
                  for c in updates.columns if c not in keys]
    # The marker tells an update row with a NULL key from a key missing on the update side.
    marked = upd.withColumn("_upd_present", F.lit(True)).alias("upd")
    joined = cur.join(marked, cond, "full_outer")
    return joined.select(*[F.when(F.col("_upd_present").isNotNull(), F.col(f"upd.{k}"))
                            .otherwise(F.col(f"cur.{k}")).alias(k) for k in keys],
                         *value_cols)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest completed ``v=N`` version folder of a versioned table."""
    from jobscope.sources.fs import latest_batch_dir

    return latest_batch_dir(spark, table_dir, prefix="v=")


def merge_into_versioned(updates: DataFrame, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``table_dir`` and publish the result as a new version.

    The merge reads the current version and writes the next one beside it,
    never over the files being read; rerunning with the same updates gives
    the same table.
    """
    spark = updates.sparkSession
    current = latest_version(spark, table_dir)
    merged = upsert_by_key(spark.read.parquet(current), updates, keys) if current else updates
    return publish_summary(merged, table_dir, keys)


# DuckDB statements of the loads: the warehouse copies equal the exports row for row.
LOAD_POSTINGS_SQL = "SELECT " + ", ".join(POSTING_COLUMNS) + " FROM job_postings"
LOAD_SKILLS_SQL = "SELECT job_link, job_skills FROM job_skills"

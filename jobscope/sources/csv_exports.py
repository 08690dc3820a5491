"""CSV exports with broken records: what can't be loaded is set aside with its text, not lost or loaded wrongly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobscope.schemas import POSTING_COLUMNS
from jobscope.sources.tables import materialize_parts

REJECTED = "rejected_record"
#: The exports by name, with the columns of their records.
EXPORTS = {"postings": POSTING_COLUMNS, "skills": ["job_link", "job_skills"]}


def read_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Every record of a CSV export: its fields as text, or its whole text in ``rejected_record`` if their number is wrong.

    Files begin with a header line. Fields may be in double quotes, with inner
    quotes doubled, and may then hold commas and line breaks. An empty field is
    ''. As a record can span lines, a file is read by one task; exports come in many files.
    """
    schema = StructType([StructField(c, StringType()) for c in [*columns, REJECTED]])
    records = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("lineSep", "\n")
               .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
               .option("columnNameOfCorruptRecord", REJECTED).csv(path))
    good = F.col(REJECTED).isNull()
    return records.select(*[F.when(good, F.coalesce(c, F.lit(""))).alias(c) for c in columns], REJECTED)


def load_exports(spark: SparkSession, paths: dict[str, str], tables_dir: str) -> DataFrame:
    """Load exports into columnar tables and return every record: export, fields and rejected_record.

    ``paths`` names the CSV files of "postings" and "skills". Each export is parsed
    once and becomes the new version of its table under ``tables_dir``, so a rerun
    replaces what readers see. In a version, ``loaded=true`` holds the good
    records in named columns and ``loaded=false`` is the quarantine.
    """
    found = None
    for name, path in paths.items():
        records = read_export(spark, path, EXPORTS[name]).withColumn("loaded", F.col(REJECTED).isNull())
        stored = materialize_parts(records, f"{tables_dir}/{name}", "loaded")
        rows = stored.select(F.lit(name).alias("export"), F.when(F.col("loaded"), F.array(*EXPORTS[name])).alias("fields"), REJECTED)
        found = rows if found is None else found.union(rows)
    return found

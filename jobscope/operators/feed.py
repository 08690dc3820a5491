"""The live feed as tables: strict parsing, cells, per-field latest values and audits.

Each record is identified by (topic, partition, offset); a record delivered
more than once is counted once. Later means a larger (offset, partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.feed_json import field_text_map, with_reason
from jobscope.schemas import POSTING_COLUMNS, POSTING_FIELDS

RECORD_KEY = ["topic", "partition", "offset"]

# Kinds of cells: a marker that the key exists, a posting field, a field outside the posting schema.
PRESENCE, POSTING_FIELD, EXTRA_FIELD = 0, 1, 2


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    return feed.dropDuplicates(RECORD_KEY)


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", F.when(F.col("reason").isNull(), field_text_map("value")))


def classify(records: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and ``fields``, the text map of an accepted object.

    For records that are already distinct, such as one de-duplicated micro-batch.
    """
    return _with_fields(with_reason(records))


def classified_records(feed: DataFrame) -> DataFrame:
    """Distinct records of a feed table with ``reason`` and ``fields``.

    The reason is computed per delivery and carried through the
    de-duplicating aggregation, which also keeps a later filter on it from
    being pushed down and evaluated a second time.
    """
    per_delivery = with_reason(feed.select("key", "value", *RECORD_KEY, "timestamp"))
    records = per_delivery.groupBy(*RECORD_KEY).agg(
        *[F.first(c).alias(c) for c in ["key", "value", "timestamp", "reason"]])
    return _with_fields(records)


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted records with their payload ``job_link``."""
    return (classified.filter(F.col("reason").isNull())
            .withColumn("job_link", F.col("fields")["job_link"]))


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected records with their reason: the quarantine's rows."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "key", "value", "reason")


def _extra_map(fields: Column) -> Column:
    known = F.array(*[F.lit(c) for c in POSTING_COLUMNS])
    return F.map_filter(fields, lambda k, v: ~F.array_contains(known, k) & v.isNotNull())


def parse_feed(feed: DataFrame) -> DataFrame:
    """Accepted records as typed posting updates keyed by the payload job_link."""
    acc = accepted(classified_records(feed))
    return acc.select(
        "partition", "offset", "timestamp", "job_link",
        *[F.col("fields")[c].alias(c) for c in POSTING_FIELDS],
        _extra_map(F.col("fields")).alias("extra"),
    )


def record_cells(acc: DataFrame, with_presence: bool = False) -> DataFrame:
    """One cell per non-null field of each accepted record, job_link excepted.

    Columns: partition, offset, timestamp, job_link, field, value, kind and
    ``seq`` = (offset, partition), the order in which updates apply.
    """
    entries = F.map_entries(F.map_filter(F.col("fields"), lambda k, v: (k != "job_link") & v.isNotNull()))
    if with_presence:
        marker = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))
        entries = F.concat(F.array(marker), entries)
    fields = F.array(*[F.lit(c) for c in POSTING_FIELDS])
    return (acc.select("partition", "offset", "timestamp", "job_link", F.explode(entries).alias("e"))
            .select(
                "partition", "offset", "timestamp", "job_link",
                F.col("e.key").alias("field"), F.col("e.value").alias("value"),
                F.when(F.col("e.key").isNull(), F.lit(PRESENCE))
                 .when(F.array_contains(fields, F.col("e.key")), F.lit(POSTING_FIELD))
                 .otherwise(F.lit(EXTRA_FIELD)).alias("kind"),
                F.struct("offset", "partition").alias("seq")))


def posting_cells(feed: DataFrame) -> DataFrame:
    """One (partition, offset, job_link, field, value) per non-null field of every accepted record."""
    cells = record_cells(accepted(classified_records(feed)))
    return cells.select("partition", "offset", "job_link", "field", "value")


def latest_cells(cells: DataFrame) -> DataFrame:
    """Per (job_link, kind, field), the value with the greatest ``seq``, and that ``seq``.

    A plain aggregation: a very hot key is combined map-side and split over
    its fields. Its output is itself a cell log, the compacted form of its input.
    """
    return (cells.groupBy("job_link", "kind", "field")
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")))


def cells_to_rows(latest: DataFrame) -> DataFrame:
    """The few cells left per key as the 13 posting columns and the ``extra`` map."""
    posting = [F.max(F.when((F.col("kind") == POSTING_FIELD) & (F.col("field") == c), F.col("value"))).alias(c)
               for c in POSTING_FIELDS]
    extra = F.map_from_entries(F.collect_list(
        F.when(F.col("kind") == EXTRA_FIELD, F.struct("field", "value"))))
    return latest.groupBy("job_link").agg(*posting, extra.alias("extra"))


def merge_cells(cells: DataFrame) -> DataFrame:
    """Per job_link, the latest value of every field: the live-store view of a cell log."""
    return cells_to_rows(latest_cells(cells))


def latest_postings(feed: DataFrame) -> DataFrame:
    """Per job_link of the feed alone, the latest non-null value of every field."""
    acc = accepted(classified_records(feed))
    return merge_cells(record_cells(acc, with_presence=True))


def quarantine(feed: DataFrame) -> DataFrame:
    """Every rejected record once, with its reason."""
    return rejected(classified_records(feed))


def replay_feed(feed: DataFrame) -> DataFrame:
    """The whole feed as a table of distinct records, values unparsed."""
    return distinct_records(feed).select("partition", "offset", "key", "value", "timestamp")


def posting_status_periods(feed: DataFrame) -> DataFrame:
    """Per posting the periods in which its live status was open or closed.

    A period is a longest run of updates with the same status in order of
    (offset, partition, topic); it ends when the next one starts. Updates without a
    clear status don't count. Late timestamps are kept, so a period may end before it starts.

    The updates are sorted into parts by link and order, and a busy link spreads over many of them.
    Runs are found within each part. Then one row per link and part tells whether a part goes on
    with the run of the one before, and how many periods came before it.
    """
    status = F.col("fields")["is_being_worked"]
    updates = (accepted(classified_records(feed))
               .select("job_link", "timestamp", F.struct("offset", "partition", "topic").alias("_at"),
                       F.when(status.isin("t", "true"), True).when(status.isin("f", "false"), False).alias("is_open"))
               .filter(F.col("is_open").isNotNull())
               .repartitionByRange("job_link", "_at").withColumn("_part", F.spark_partition_id()).checkpoint())
    in_part = Window.partitionBy("job_link", "_part").orderBy("_at")
    turns = F.coalesce((F.col("is_open") != F.lag("is_open").over(in_part)).cast("int"), F.lit(0))
    runs = updates.withColumn("_turns", turns).withColumn("_run", F.sum("_turns").over(in_part))
    across = Window.partitionBy("job_link").orderBy("_part")
    opens = F.coalesce((F.col("_first") != F.lag("_last").over(across)).cast("int"), F.lit(1))
    parts = (runs.groupBy("job_link", "_part")
             .agg(F.min_by("is_open", "_at").alias("_first"), F.max_by("is_open", "_at").alias("_last"), F.max("_run").alias("_turned"))
             .withColumn("_opens", opens)
             .select("job_link", "_part", (F.sum(F.col("_turned") + F.col("_opens")).over(across) - F.col("_turned")).alias("_before")))
    periods = (runs.join(parts, ["job_link", "_part"]).groupBy("job_link", (F.col("_before") + F.col("_run")).cast("int").alias("period"))
               .agg(F.first("is_open").alias("is_open"), F.min_by("timestamp", "_at").alias("started_at"), F.count("*").alias("updates")))
    following = periods.select("job_link", (F.col("period") - 1).alias("period"), F.col("started_at").alias("ended_at"))
    return (periods.join(following, ["job_link", "period"], "left")
            .select("job_link", "period", "is_open", "started_at", "ended_at", "updates"))


def feed_key_mismatch(feed: DataFrame) -> DataFrame:
    """Accepted records whose message key is missing or differs from the payload job_link."""
    acc = accepted(classified_records(feed))
    return (acc.filter(~F.col("key").eqNullSafe(F.col("job_link")))
            .select("partition", "offset", F.col("key").alias("message_key"),
                    F.col("job_link").alias("payload_job_link")))


def feed_schema_drift(feed: DataFrame) -> DataFrame:
    """Per top-level field name of accepted records: how often non-null, null or '' and when first seen."""
    acc = accepted(classified_records(feed))
    entries = acc.select("timestamp", F.explode(F.map_entries("fields")).alias("e"))
    known = F.array(*[F.lit(c) for c in POSTING_COLUMNS])
    return (entries.groupBy(F.col("e.key").alias("field"))
            .agg(F.count("e.value").alias("present"),
                 F.count_if(F.col("e.value").isNull()).alias("nulls"),
                 F.count_if(F.col("e.value") == "").alias("empties"),
                 F.min("timestamp").alias("first_seen_at"))
            .select("field", F.array_contains(known, F.col("field")).alias("known"),
                    "present", "nulls", "empties", "first_seen_at"))


def feed_delivery_audit(feed: DataFrame) -> DataFrame:
    """Per partition: deliveries, distinct records, redelivered records, offset range, accepted and rejected."""
    per_record = (with_reason(feed.select("value", *RECORD_KEY)).groupBy(*RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("n"), F.first("reason").isNull().alias("ok")))
    return (per_record.groupBy("partition")
            .agg(F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("n") > 1).alias("redelivered"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected")))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def daily_live_activity(feed: DataFrame) -> DataFrame:
    """Per UTC day of record time: accepted updates, postings updated and postings first seen."""
    acc = (accepted(classified_records(feed))
           .select("job_link", "offset", "partition", utc_day("timestamp").alias("day")))
    per_day = acc.groupBy("day").agg(F.count(F.lit(1)).alias("updates"),
                                     F.count_distinct("job_link").alias("postings_updated"))
    firsts = (acc.groupBy("job_link").agg(F.min_by("day", F.struct("offset", "partition")).alias("day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("new_postings")))
    return (per_day.join(firsts, "day", "left")
            .select("day", "updates", "postings_updated",
                    F.coalesce("new_postings", F.lit(0)).cast("bigint").alias("new_postings")))


def publish_feed(postings: DataFrame) -> DataFrame:
    """Feed messages from postings rows: key = job_link, value = JSON of the non-NULL fields.

    ``to_json`` omits NULL struct fields and escapes quotes and backslashes,
    keeping non-ASCII text as is.
    """
    return postings.select(F.col("job_link").alias("key"),
                           F.to_json(F.struct(*POSTING_COLUMNS), {"ignoreNullFields": "true"}).alias("value"))


# DuckDB statement of the replay: copies of a record are identical, so DISTINCT keeps one.
# Record times are returned as UTC wall-clock timestamps, as Spark shows them in a UTC session.
REPLAY_FEED_SQL = ('SELECT DISTINCT "partition", "offset", "key", "value", '
                   '"timestamp" AT TIME ZONE \'UTC\' AS "timestamp" FROM feed_messages')

"""Schemas of the job-market inputs and of the live postings store."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 14 posting columns in export order; job_link is the natural key.
POSTING_COLUMNS = [
    "job_link",
    "last_processed_time",
    "got_summary",
    "got_ner",
    "is_being_worked",
    "job_title",
    "company",
    "job_location",
    "first_seen",
    "search_city",
    "search_country",
    "search_position",
    "job_level",
    "job_type",
]

# The 13 posting fields besides the key.
POSTING_FIELDS = POSTING_COLUMNS[1:]

POSTINGS_SCHEMA = StructType([StructField(c, StringType(), True) for c in POSTING_COLUMNS])

SKILLS_SCHEMA = StructType(
    [StructField("job_link", StringType(), True), StructField("job_skills", StringType(), True)]
)

# One delivered record of the live topic.
FEED_SCHEMA = StructType(
    [
        StructField("key", StringType(), True),
        StructField("value", StringType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

EXTRA_TYPE = MapType(StringType(), StringType(), True)

# The live postings store: one row per job_link, 13 fields and unknown fields in `extra`.
STORE_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in POSTING_COLUMNS]
    + [StructField("extra", EXTRA_TYPE, True)]
)

REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("location", StringType(), True),
    ]
)

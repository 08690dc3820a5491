"""Readers and writers at the edges of the jobs."""

from jobscope.sources.tables import (
    load_columnar,
    materialize,
    publish_summary,
    read_postings,
    read_latest,
    read_postings_csv,
    read_skills,
    read_skills_csv,
    read_store,
    read_table,
)

__all__ = [
    "load_columnar",
    "materialize",
    "publish_summary",
    "read_postings",
    "read_latest",
    "read_postings_csv",
    "read_skills",
    "read_skills_csv",
    "read_store",
    "read_table",
]

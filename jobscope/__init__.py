"""jobscope: job-market analytics on Spark.

Batch summaries of scraped job postings and their skill lists, a strict parser
for the live posting feed, per-field upserts into the live postings store, and
Structured Streaming jobs that keep the published summaries current.

Every operator is a plain function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst can prune columns, push filters into the
scan and plan partial aggregation before each shuffle.
"""

from jobscope import schemas

__all__ = ["schemas"]

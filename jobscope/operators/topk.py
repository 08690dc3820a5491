"""Top-k rows within groups.

``row_number`` over a window followed by a filter on the rank is planned by
Spark with a group limit on both sides of the shuffle: each map task keeps
only its first k rows per group before anything is exchanged, so a group that
holds a large share of the rows does not flood a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 5) -> DataFrame:
    """The first ``k`` rows of every group under ``order``; the rank is not output."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def top_k(df: DataFrame, order: Sequence[Column], k: int = 5) -> DataFrame:
    """The first ``k`` rows overall; Spark keeps a k-row heap per task before merging."""
    return df.orderBy(*order).limit(k)

"""Connected groups of skills that postings list together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.skills import normalized_mentions, skill_cooccurrence


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its connected component.

    Rounds of min-label propagation along the edges, each followed by a
    pointer-jumping step (a vertex adopts its label's label), so labels travel
    a doubling distance per round. Each round is an aggregation and two joins
    keyed by vertex; the edges are checkpointed once and the labels every
    round to the session's checkpoint directory, which cuts the lineage. The loop ends when a round
    changes no label, which the driver learns from a single count.

    ``vertices`` has column ``v``; ``edges`` has columns ``src`` and ``dst``.
    """
    # Both directions of every edge, written once so that rounds do not recompute the edges.
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .checkpoint())
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint()
    while True:
        spread = both.join(labels, both["src"] == labels["v"]).select(F.col("dst").alias("v"), "label")
        stepped = labels.unionByName(spread).groupBy("v").agg(F.min("label").alias("label"))
        jump = stepped.select(F.col("v").alias("_l"), F.col("label").alias("_ll"))
        new = (stepped.join(jump, stepped["label"] == jump["_l"], "left")
               .select("v", F.least("label", F.coalesce("_ll", "label")).alias("label"))
               .checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "_old"), "v")
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels


def skill_graph_components(skills: DataFrame, min_postings: int = 2) -> DataFrame:
    """Every cleaned skill with its component: linked skills share at least ``min_postings`` postings.

    ``component_id`` is the smallest skill of the component in binary order.
    """
    vertices = normalized_mentions(skills).select(F.col("skill").alias("v")).distinct()
    edges = (skill_cooccurrence(skills).filter(F.col("posting_count") >= min_postings)
             .select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst")))
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias("skill"), F.col("label").alias("component_id"), "component_size"))

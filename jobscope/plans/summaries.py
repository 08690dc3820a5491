"""The whole batch job: load both exports and publish the seven summary tables.

Order follows the data: the exports are copied into columnar warehouse tables
first; the skill mentions table is written once from the warehouse skills and
read back by the skill counts, which are published once and feed the top-five
table. Every output replaces its previous version, so a rerun gives the same
tables. The year table is merged by key, which is idempotent for equal input.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from jobscope.operators import companies, geo, skills, trends
from jobscope.plans import inputs
from jobscope.session import table_path
from jobscope.sources.tables import load_columnar, materialize, merge_into_versioned, publish_summary

SUMMARY_NAMES = ["location_heat_map", "country_features", "city_features", "year_features",
                 "company_level_counts", "skill_level_counts", "top_skills_by_level"]


def publish_all_summaries(postings_raw: DataFrame, skills_raw: DataFrame, out_root: str,
                          parallelism: int = 4) -> DataFrame:
    """Run the batch job into ``out_root``; returns (summary, row_count) per published table.

    The loads and the mention table come first. The summaries then depend only
    on those tables, so they are submitted as concurrent Spark jobs from a few
    threads (the skill counts and the top five that reads them stay in one
    chain); small summaries no longer wait for each other.
    """
    spark = postings_raw.sparkSession
    postings = load_columnar(postings_raw, f"{out_root}/warehouse/job_postings", "orc")
    skill_lists = load_columnar(skills_raw, f"{out_root}/warehouse/job_skills", "orc")
    mentions = materialize(skills.explode_skills(skill_lists), f"{out_root}/warehouse/skill_mentions")
    out = f"{out_root}/summaries"

    def skill_chain() -> dict[str, DataFrame]:
        counts = publish_summary(skills.with_table_id(skills.skill_counts_from_mentions(postings, mentions)),
                                 f"{out}/skill_level_counts", ["job_level", "skill"])
        top = publish_summary(skills.top_skills(counts, "job_level"), f"{out}/top_skills_by_level",
                              ["job_level", "skill"], order=[F.asc("job_level"), F.desc("skill_count")])
        return {"skill_level_counts": counts, "top_skills_by_level": top}

    tasks: dict[str, Callable[[], DataFrame | dict[str, DataFrame]]] = {
        "skills": skill_chain,
        "location_heat_map": lambda: publish_summary(geo.location_stats(postings), f"{out}/location_heat_map",
                                                     ["location_key"]),
        "country_features": lambda: publish_summary(geo.country_stats(postings), f"{out}/country_features",
                                                    ["search_country"]),
        "city_features": lambda: publish_summary(geo.city_stats(postings), f"{out}/city_features",
                                                 ["search_city"]),
        "year_features": lambda: merge_into_versioned(trends.monthly_duration(postings), f"{out}/year_features",
                                                      ["year"]),
        "company_level_counts": lambda: publish_summary(
            companies.company_counts(postings), f"{out}/company_level_counts", ["job_level", "company"],
            order=[F.asc("job_level"), F.desc("total_job_postings")]),
    }
    published: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, future in futures.items():
            result = future.result()
            published.update(result if isinstance(result, dict) else {name: result})

    rows = [(name, published[name].count()) for name in SUMMARY_NAMES]
    schema = StructType([StructField("summary", StringType(), False), StructField("row_count", LongType(), False)])
    return spark.createDataFrame(rows, schema)


def build_all_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job over a dataset folder, published under the session's shared folder."""
    return publish_all_summaries(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir),
                                 table_path(spark, inputs.dataset_id(data_dir), "batch"))

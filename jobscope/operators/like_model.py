"""How likely a seeker is to like a posting, learnt from earlier likes and skips.

A logistic regression over a few facts of seeker and posting: how often each
was part of a like before, and how well they fit. The model is a table of one
weight per fact, so scoring is a plain column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.operators.seekers import LIKE, MARKET, profile_skills
from jobscope.operators.skills import skill_sets

#: The facts that the model weighs.
FACTS = ["seeker_likes", "posting_likes", "shared_skills", "same_country", "same_level"]
#: Name under which the model keeps the rate of likes that it started from.
USUAL = "usual_rate"
FOLDS = 5
#: A seeker or posting starts as if it had this many judgements at the usual rate of likes.
PRIOR = 5.0


def _like_rate(pairs: DataFrame, known: DataFrame, key: str, name: str, usual: float) -> DataFrame:
    """Add the log-odds of a like among the key's known judgements of other folds than the row's own."""
    by_fold = known.groupBy(key, "fold").agg(F.sum("liked").alias("_likes"), F.count("*").alias("_n"))
    total = by_fold.groupBy(key).agg(F.sum("_likes").alias("_all_likes"), F.sum("_n").alias("_all"))
    zero = F.lit(0)
    likes = F.coalesce("_all_likes", zero) - F.coalesce("_likes", zero) + PRIOR * usual
    n = F.coalesce("_all", zero) - F.coalesce("_n", zero) + PRIOR
    return (pairs.join(total, key, "left").join(by_fold, [key, "fold"], "left")
            .withColumn(name, F.log(likes / (n - likes))).drop("_likes", "_n", "_all_likes", "_all"))


def describe(pairs: DataFrame, known: DataFrame, profiles: DataFrame, postings: DataFrame, skills: DataFrame,
             usual: float) -> DataFrame:
    """``pairs`` (user_id, job_link, fold) with their ``FACTS``; what isn't known about a pair counts as no fit."""
    listed = skill_sets(skills).withColumnRenamed("skills", "_listed")
    seekers = profile_skills(profiles).withColumnsRenamed({c: f"_user_{c}" for c in MARKET})
    markets = postings.groupBy("job_link").agg(*[F.max(c).alias(c) for c in MARKET])
    rated = _like_rate(_like_rate(pairs, known, "user_id", "seeker_likes", usual), known, "job_link", "posting_likes", usual)
    joined = rated.join(seekers, "user_id", "left").join(markets, "job_link", "left").join(listed, "job_link", "left")
    fit = F.size(F.array_intersect("skills", "_listed")) / F.greatest(F.lit(1), F.size(F.array_union("skills", "_listed")))
    same = lambda c: F.coalesce((F.col(c) == F.col(f"_user_{c}")).cast("double"), F.lit(0.0))
    either = F.col("skills").isNotNull() & F.col("_listed").isNotNull()
    return joined.select(*pairs.columns, "seeker_likes", "posting_likes", F.when(either, F.sqrt(fit)).otherwise(0.0).alias("shared_skills"),
                         same("search_country").alias("same_country"), same("job_level").alias("same_level"))


def with_fold(judged: DataFrame) -> DataFrame:
    """Judgements with ``liked`` (0 or 1) and the fold that keeps a judgement out of its own facts."""
    return judged.withColumns({"liked": (F.col("action") == LIKE).cast("int"),
                               "fold": F.pmod(F.xxhash64("event_id"), F.lit(FOLDS)).cast("int")})


def learn_likes(described: DataFrame, usual: float) -> DataFrame:
    """The weights (fact, weight) of a logistic regression of ``liked``; the fact '' is the constant.

    ``described`` must hold both likes and skips.
    """
    # Every pass of the regression reads the rows again, so their facts are worked out once and kept.
    rows = VectorAssembler(inputCols=FACTS, outputCol="facts").transform(described).select("liked", "facts").checkpoint()
    model = LogisticRegression(featuresCol="facts", labelCol="liked", regParam=1e-3).fit(rows)
    weights = [*zip(FACTS, map(float, model.coefficients), strict=True), ("", float(model.intercept)), (USUAL, float(usual))]
    return described.sparkSession.createDataFrame(weights, "fact string, weight double")


def _as_dict(weights: DataFrame) -> dict[str, float]:
    return {r["fact"]: r["weight"] for r in weights.limit(len(FACTS) + 2).collect()}


def score_pairs(pairs: DataFrame, weights: DataFrame, known: DataFrame, profiles: DataFrame, postings: DataFrame, skills: DataFrame) -> DataFrame:
    """``pairs`` (user_id, job_link, ...) with the probability of a like by a model learnt before.

    ``known`` holds the judgements so far, with liked and fold (see :func:`with_fold`).
    """
    described = describe(pairs.withColumn("fold", F.lit(-1)), known, profiles, postings, skills, _as_dict(weights)[USUAL])
    return described.select(*pairs.columns, like_probability(weights).alias("like_probability"))


def like_probability(weights: DataFrame) -> Column:
    """The probability of a like from the columns ``FACTS``."""
    known = _as_dict(weights)
    total = reduce(lambda a, b: a + b, [F.col(f) * known[f] for f in FACTS], F.lit(known[""]))
    return 1 / (1 + F.exp(-total))

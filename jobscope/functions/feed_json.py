"""Strict reading of live-feed records.

A record is accepted when its value is complete, strict JSON whose top level is
an object with no repeated field name and whose ``job_link`` is a non-empty JSON
string. Everything here is a built-in expression: the variant parser checks
strict syntax, ``json_object_keys`` exposes repeated names, and ``from_json``
turns accepted objects into a map of field text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

# Rejection reasons, in the order they are tested.
REJECT_REASONS = [
    "null_value",
    "malformed_json",
    "not_an_object",
    "duplicate_field",
    "missing_job_link",
    "invalid_job_link",
]

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TEXT_MAP = MapType(StringType(), StringType(), True)


def _wrapped_in_array(v: Column) -> Column:
    return F.concat(F.lit("["), v, F.lit("]"))


def _wrapped_in_object(v: Column) -> Column:
    return F.concat(F.lit('{"w":'), v, F.lit("}"))


def with_reason(df: DataFrame, value: str = "value", out: str = "reason") -> DataFrame:
    """Add ``out``: why each feed value is rejected, or NULL when it is accepted.

    The parser stops after the first JSON value, so the text is parsed inside
    an array and inside an object: trailing text after the value breaks at
    least one of the two wrappers, which makes the check one of complete JSON.

    The three parses are columns of their own projection. Spark does not
    share a sub-expression between the branches of a CASE, so computing the
    reason straight from the text would parse it again in every branch.
    """
    v = F.col(value)
    parsed = df.select(
        "*",
        F.try_parse_json(_wrapped_in_array(v)).alias("_as_array"),
        F.try_parse_json(_wrapped_in_object(v)).isNotNull().alias("_complete"),
        F.json_object_keys(v).alias("_keys"),
    )
    linked = parsed.select("*", F.try_variant_get("_as_array", "$[0].job_link", "variant").alias("_link"))
    keys, link = F.col("_keys"), F.col("_link")
    repeated = F.size(keys) > F.size(F.array_distinct(keys))
    # The variant parser also refuses repeated names; such text is still classified
    # for strict syntax by the Jackson reader with its lenient options off.
    strict_with_repeats = (
        F.from_json(_wrapped_in_array(v), ArrayType(StringType()), _STRICT).isNotNull()
        & F.from_json(_wrapped_in_object(v), _TEXT_MAP, _STRICT).isNotNull()
    )
    reason = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(
            F.col("_as_array").isNull() | ~F.col("_complete"),
            F.when(keys.isNotNull() & repeated & strict_with_repeats, F.lit("duplicate_field"))
            .otherwise(F.lit("malformed_json")),
        )
        .when(keys.isNull(), F.lit("not_an_object"))
        .when(repeated, F.lit("duplicate_field"))
        .when(link.isNull() | F.is_variant_null(link), F.lit("missing_job_link"))
        .when(
            (F.schema_of_variant(link) != "STRING") | (F.variant_get(link, "$", "string") == ""),
            F.lit("invalid_job_link"),
        )
    )
    return linked.select("*", reason.alias(out)).drop("_as_array", "_complete", "_keys", "_link")


def field_text_map(value: str | Column = "value") -> Column:
    """Top-level fields of an accepted object as text.

    Strings keep their text, numbers and booleans their JSON literal, nested
    objects and arrays become compact JSON, and JSON null becomes NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v, _TEXT_MAP)

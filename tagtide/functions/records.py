"""Typed access to raw JSON records.

A raw line is parsed once into a VARIANT; every field is then read with its
JSON type checked, so a number never passes for a string and a string never
passes for an id.  All of it runs as JVM expressions inside whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON integer kinds as reported by schema_of_variant.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# The typed post: (field, JSON kind, required) in schema order.
POST_FIELDS = (
    ("createdAt", "string", True),
    ("id", "long", True),
    ("text", "string", True),
    ("source", "string", True),
    ("device", "string", False),
    ("lang", "string", False),
)
USER_FIELDS = (
    ("id", "long", True),
    ("name", "string", True),
    ("screenName", "string", True),
    ("location", "string", False),
    ("url", "string", False),
    ("description", "string", False),
    ("followersCount", "long", True),
    ("friendsCount", "long", True),
    ("listedCount", "long", True),
    ("favouritesCount", "long", True),
    ("statusesCount", "long", True),
    ("createdAt", "string", True),
    ("lang", "string", False),
    ("profileImageUrl", "string", False),
)

SPARK_TYPE = {"string": "string", "long": "bigint"}


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects with a repeated key parse (the last value counts), whatever the session was set to."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_variant(value: Column) -> Column:
    """Parse a string that is exactly one JSON value into a VARIANT, else null.

    The parser stops at the end of the first value, so the string is parsed as
    the first element of an array whose second one is its hash: text after the
    value would put something else in that place.
    """
    told = F.xxhash64(value)
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), told.cast("string"), F.lit("]")))
    first = F.transform(F.array(both), lambda x: F.when(
        F.try_variant_get(x, "$[1]", "bigint") == told, F.try_variant_get(x, "$[0]", "variant")))
    return F.element_at(first, 1)


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when ``value``, parsed by ``parse_variant``, is an object."""
    return parsed.isNotNull() & value.rlike(r"\A[ \t\n\r]*\{")


def member(parsed: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL null when the key is absent."""
    return F.try_variant_get(parsed, path, "variant")


def kind_of(sub: Column) -> Column:
    """The JSON kind of a VARIANT member, such as STRING, BIGINT or VOID."""
    return F.schema_of_variant(sub)


def has_kind(sub: Column, kind: str) -> Column:
    """True when ``sub`` holds a JSON value of ``kind`` ("string" or "long")."""
    if kind == "string":
        return kind_of(sub) == F.lit("STRING")
    if kind == "long":
        return kind_of(sub).isin(*INTEGER_KINDS)
    raise ValueError(f"unknown kind {kind}")


def typed_member(parsed: Column, path: str, kind: str) -> Column:
    """The value at ``path`` when it has JSON ``kind``, else null."""
    sub = member(parsed, path)
    return F.when(has_kind(sub, kind), F.try_variant_get(sub, "$", SPARK_TYPE[kind]))

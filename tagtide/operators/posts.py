"""Validating raw posts against the typed schema, and what derives from it.

``classify_lines`` parses each raw line once and adds, beside the input
columns, the typed ``post`` struct and the verdict (``reason``, ``field``).
Every other operator here is a projection or filter of that frame, so a job
that needs valid posts, rejects and texts parses each line only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions import records as R
from tagtide.functions.device import classify_device
from tagtide.functions.timefmt import event_time, parse_created_at

NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"

_PARSED = "_parsed"
_IS_OBJECT = "_is_object"


# Failure codes of one field check.
_OK, _MISSING, _WRONG = 0, 1, 2


def _all_fields() -> list[tuple[str, str, str, bool]]:
    """(name, JSON path, kind, required) of every checked field, in schema order."""
    fields = [(n, f"$.{n}", k, r) for n, k, r in R.POST_FIELDS]
    fields.append(("user", "$.user", "object", True))
    fields += [(f"user.{n}", f"$.user.{n}", k, r) for n, k, r in R.USER_FIELDS]
    return fields


def _failure_code(kind: Column, expected: str, required: bool) -> Column:
    """0 when the member's JSON kind is acceptable, 1 when missing, 2 when wrong."""
    missing = kind.isNull() | (kind == F.lit("VOID"))
    if expected == "string":
        right = kind == F.lit("STRING")
    elif expected == "long":
        right = kind.isin(*R.INTEGER_KINDS)
    else:
        right = kind.startswith("OBJECT")
    code = F.when(missing, F.lit(_MISSING if required else _OK)).when(right, F.lit(_OK))
    return code.otherwise(F.lit(_WRONG))


def _typed_post(parsed: Column) -> Column:
    """The typed post struct read from a parsed line (valid lines only)."""
    post = [F.try_variant_get(parsed, f"$.{n}", R.SPARK_TYPE[k]).alias(n) for n, k, _ in R.POST_FIELDS]
    user = [F.try_variant_get(parsed, f"$.user.{n}", R.SPARK_TYPE[k]).alias(n)
            for n, k, _ in R.USER_FIELDS]
    return F.struct(*post, F.struct(*user).alias("user"))


def _pinned(column: Column, name: str) -> Column:
    """``column`` produced by a one-row generator rather than a projection.

    Catalyst pushes a filter below projections by inlining their
    expressions, which would re-parse a line in the filter for every field
    check.  A filter is never pushed below a generator's output, so values
    made here are computed once per row and shared by the filter above.
    """
    return F.explode(F.array(column)).alias(name)


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``valid``, ``reason``, ``field`` and the typed ``post`` to raw lines.

    ``reason`` is null for a valid post, ``not_json`` when the line is not one
    JSON object, else ``missing_field`` or ``wrong_type`` for the first failing
    field in schema order, which ``field`` names.  User fields are checked only
    when ``user`` is an object.  Each line is parsed once.
    """
    R.allow_repeated_keys(lines.sparkSession)
    value = F.col(value_col)
    fields = _all_fields()
    parsed = F.col(_PARSED)
    kinds = [F.schema_of_variant(R.member(parsed, path)).alias(f"_k{i}")
             for i, (_, path, _, _) in enumerate(fields)]
    with_kinds = (lines
                  .select("*", _pinned(R.parse_variant(value), _PARSED))
                  .select("*", R.is_json_object(value, parsed).alias(_IS_OBJECT), *kinds))
    user_index = [f[0] for f in fields].index("user")
    user_is_object = F.col(f"_k{user_index}").startswith("OBJECT")
    codes = []
    for i, (name, _, kind, required) in enumerate(fields):
        code = _failure_code(F.col(f"_k{i}"), kind, required)
        if name.startswith("user."):
            code = F.when(user_is_object, code).otherwise(F.lit(_OK))
        codes.append(code)
    # 1-based index of the first failing field, 0 when every field passes.
    first = F.array_position(F.array(*[c > 0 for c in codes]), True)
    verdict = F.struct(F.array(*codes).alias("codes"), first.alias("first"))
    kept = lines.columns + [_PARSED, _IS_OBJECT]
    checked = with_kinds.select(*kept, _pinned(verdict, "_verdict"))
    is_object = F.col(_IS_OBJECT)
    first_index = F.col("_verdict.first").cast("int")
    names = F.array(*[F.lit(f[0]) for f in fields])
    reason = (F.when(~is_object, F.lit(NOT_JSON))
              .when(first_index == 0, F.lit(None).cast("string"))
              .when(F.element_at("_verdict.codes", first_index) == _MISSING, F.lit(MISSING_FIELD))
              .otherwise(F.lit(WRONG_TYPE)))
    field = F.when(is_object & (first_index > 0), F.element_at(names, first_index))
    out = (checked
           .withColumn("reason", reason)
           .withColumn("field", field)
           .withColumn("valid", F.col("reason").isNull())
           .withColumn("post", F.when(F.col("valid"), _typed_post(parsed))))
    return out.drop(_PARSED, _IS_OBJECT, "_verdict")


def fail_on_reject(checked: DataFrame) -> DataFrame:
    """Stop the job at the first line that is not a valid post.

    The check is a filter, so it runs in the task that meets the line and
    fails the job with the line's reason and field.
    """
    message = F.concat(F.lit("rejected line: "), F.col("reason"),
                       F.lit(" "), F.coalesce(F.col("field"), F.lit("")))
    return checked.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))


def formalize_posts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that are valid typed posts, with the typed ``post`` struct."""
    return (classify_lines(lines, value_col)
            .where(F.col("valid"))
            .drop("valid", "reason", "field"))


def reject_quarantine(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that fail the typed schema, with ``reason`` and ``field``."""
    return (classify_lines(lines, value_col)
            .where(~F.col("valid"))
            .drop("valid", "post"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines counted per (reason, field)."""
    return rejects.groupBy("reason", "field").agg(F.count(F.lit(1)).alias("n"))


def enrich_device(posts: DataFrame) -> DataFrame:
    """Set ``post.device`` from ``post.source``, replacing any incoming value."""
    return posts.withColumn(
        "post", F.col("post").withField("device", classify_device(F.col("post.source"))))


def device_counts(enriched: DataFrame) -> DataFrame:
    """Posts counted per device label."""
    return (enriched.groupBy(F.col("post.device").alias("device"))
            .agg(F.count(F.lit(1)).alias("n")))


def with_event_time(posts: DataFrame, ingest_col: str = "ingest_ts") -> DataFrame:
    """Add ``created_ts`` (createdAt as UTC) and ``event_ts`` (else arrival)."""
    created = parse_created_at(F.col("post.createdAt"))
    return (posts.withColumn("created_ts", created)
            .withColumn("event_ts", event_time(F.col("created_ts"), F.col(ingest_col))))


def last_arrivals(posts: DataFrame, *columns: Column) -> DataFrame:
    """The ``columns`` of each post, one row per post id: of the line that arrived last.

    That is the line with the greatest ``ingest_ts``, then the greatest ``seq``,
    so the order in which lines are read changes nothing.
    """
    last = F.max_by(F.struct(*columns), F.struct("ingest_ts", "seq")).alias("last")
    return posts.groupBy(F.col("post.id").alias("id")).agg(last).select("id", "last.*")


def with_parsed(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_parsed`` (the line as a VARIANT) and ``_is_object``, parsing once."""
    value = F.col(value_col)
    R.allow_repeated_keys(lines.sparkSession)
    return (lines.select("*", _pinned(R.parse_variant(value), _PARSED))
            .withColumn(_IS_OBJECT, R.is_json_object(value, F.col(_PARSED))))


def project_text(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep lines that are JSON objects with a string ``text``; add ``text``.

    The parse and the text come from one-row generators so that the filter
    on the text is not pushed below a preceding repartition into the scan,
    and each line is parsed once.
    """
    parsed = with_parsed(lines, value_col)
    text = F.when(F.col(_IS_OBJECT), R.typed_member(F.col(_PARSED), "$.text", "string"))
    return (parsed.select(*lines.columns, _pinned(text, "text"))
            .where(F.col("text").isNotNull()))


def parse_json(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lenient typed view of each line: ``is_object`` and typed-or-null fields."""
    parsed, is_object = F.col(_PARSED), F.col(_IS_OBJECT)
    return with_parsed(lines, value_col).select(
        *lines.columns,
        is_object.alias("is_object"),
        F.when(is_object, R.typed_member(parsed, "$.id", "long")).alias("id"),
        F.when(is_object, R.typed_member(parsed, "$.text", "string")).alias("text"),
        F.when(is_object, R.typed_member(parsed, "$.source", "string")).alias("source"),
        F.when(is_object, R.typed_member(parsed, "$.user.id", "long")).alias("user_id"),
    )


def typed_to_json(post: Column) -> Column:
    """One-line JSON of a typed post; null optionals are omitted, "" is kept."""
    return F.to_json(post)


# Compact JSON holds no raw control characters, so two of them can stand for an escaped backslash and an escaped
# quote while members are deleted; a string is then whatever stands between two quotes.
_ESCAPES = (("\\\\", "\x01"), ('\\"', "\x02"))
# Patterns that match members whose value is null, or a whole string, which is put back: what looks like a member
# inside a string is never touched.
_NULL_MEMBER_AFTER_COMMA = r',"[^"]*+":null(?=[,}])|("[^"]*+")'
_NULL_MEMBER_FIRST = r'(?<=\{)"[^"]*+":null(?:,|(?=\}))|("[^"]*+")'


def raw_to_json(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """JSON object lines re-serialized on one line, every null member removed.

    All other keys, including ones outside the typed schema, keep their
    values at any depth; integers keep full 64-bit precision.  Adds ``json``
    and keeps only lines that are JSON objects.
    """
    cleaned = F.to_json(F.col(_PARSED))
    for escape, mark in _ESCAPES:
        cleaned = F.replace(cleaned, F.lit(escape), F.lit(mark))
    for member in (_NULL_MEMBER_AFTER_COMMA, _NULL_MEMBER_FIRST):
        cleaned = F.regexp_replace(cleaned, member, "$1")
    for escape, mark in _ESCAPES:
        cleaned = F.replace(cleaned, F.lit(mark), F.lit(escape))
    return (with_parsed(lines, value_col)
            .where(F.col(_IS_OBJECT))
            .select(*lines.columns, cleaned.alias("json")))

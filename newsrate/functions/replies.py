"""Strict parsing of model replies, as built-in variant expressions.

A reply counts only if it is exactly one JSON value with nothing but white space around
it. ``try_parse_json`` alone tolerates trailing text, so the reply is parsed inside a
two-element array whose second element is the reply's own SHA-256: anything after the
value either breaks the array or changes its length, and a reply cannot forge its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


COMPANIES_TYPE = "array<struct<company_name:string,ticker:string,impact_rating:double,reasoning:string>>"


def wrapped_json(text: Column) -> Column:
    """The reply parsed inside ``[reply, "<its SHA-256>"]``, as an array of variants (null if invalid)."""
    digest = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.try_variant_get(wrapped, "$", "array<variant>")


def unwrap_json(text: Column, items: Column) -> Column:
    """The reply's value from ``wrapped_json`` when nothing came after it, else null."""
    ok = (F.size(items) == 2) & (F.try_variant_get(items[1], "$", "string") == F.sha2(text, 256))
    return F.when(ok, items[0])


def strict_json(text: Column) -> Column:
    """The reply as a VARIANT when it is exactly one JSON value, else null."""
    return unwrap_json(text, wrapped_json(text))


def with_strict_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """``strict_json`` in two projections, so the reply is parsed once."""
    return df.withColumn("_wrapped", wrapped_json(F.col(text))).withColumn(
        out, unwrap_json(F.col(text), F.col("_wrapped"))
    ).drop("_wrapped")


# The kind of a variant by the first word of its schema; numbers have several schemas.
_KINDS = {"ABSENT": "absent", "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean",
          "VOID": "null"}

def kind(v: Column) -> Column:
    """The JSON kind of a variant: object, array, string, number, boolean, null, or absent."""
    head = F.coalesce(F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0), F.lit("ABSENT"))
    kinds = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    return F.coalesce(F.try_element_at(kinds, head), F.lit("number"))


def member(v: Column, name: str) -> Column:
    """An object member as a variant (null when absent, a VOID variant when JSON null)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_empty_value(v: Column) -> Column:
    """An empty list, empty object or empty string."""
    k = kind(v)
    return (
        ((k == "array") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
        | ((k == "object") & (F.schema_of_variant(v) == "OBJECT<>"))
        | ((k == "string") & (F.try_variant_get(v, "$", "string") == ""))
    )


def as_string(v: Column) -> Column:
    """A scalar as a string, null for JSON null or absence."""
    return F.when(kind(v).isin("string", "number", "boolean"), F.try_variant_get(v, "$", "string"))


# A decimal number, with an exponent or not; casts alone also take forms like 7d or 0x1p2.
DECIMAL = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def numeric_value(v: Column) -> Column:
    """A number, or a string that reads as a number, as DOUBLE; booleans and the rest give null."""
    k = kind(v)
    return (
        F.when(k == "number", F.try_variant_get(v, "$", "double"))
        .when((k == "string") & F.try_variant_get(v, "$", "string").rlike(DECIMAL), F.try_variant_get(v, "$", "string").try_cast("double"))
    )


def element_facts(e: Column) -> Column:
    """What the checks need from one company element, each read once."""
    rating = member(e, "impact_rating")
    return F.struct(
        kind(e).alias("kind"),
        kind(member(e, "company_name")).alias("name_kind"),
        kind(rating).alias("rating_kind"),
        numeric_value(rating).alias("rating"),
    )


def element_problem(facts: Column) -> Column:
    """First thing wrong with one company element (from ``element_facts``), or null when valid."""
    return (
        F.when(facts.kind != "object", F.lit("not_an_object"))
        .when(facts.name_kind != "string", F.lit("name_missing"))
        .when(facts.rating_kind.isin("absent", "null"), F.lit("rating_missing"))
        .when(facts.rating.isNull(), F.lit("rating_type"))
        .when(~facts.rating.between(1.0, 10.0), F.lit("rating_range"))
    )


def with_company_reply(df: DataFrame, reply: str = "reply", error: str = "error", out: str = "_p") -> DataFrame:
    """Add struct ``out`` with ``status``, ``companies``, ``elements``, ``problem`` and ``nonempty``.

    ``status`` is ``call_failed``, ``parse_failed``, ``invalid`` or ``ok``; ``companies`` is
    empty unless ok; ``problem`` is the first reason a non-empty list is rejected. Each
    step is its own projection, so the reply is parsed once and every later test reads
    the parsed value instead of repeating the parse.
    """
    staged = (
        with_strict_json(df, reply, "_doc")
        .withColumns({"_doc_kind": kind(F.col("_doc")), "_c": member(F.col("_doc"), "companies")})
        .withColumns({"_ck": kind(F.col("_c")), "_items": F.try_variant_get(F.col("_c"), "$", "array<variant>")})
        .withColumn("_empty", (F.col("_ck") == "absent") | is_empty_value(F.col("_c")))
    )
    checked = staged.withColumns({
        "_problems": F.transform(F.transform("_items", element_facts), element_problem),
        "_parsed": F.transform(
            "_items",
            lambda e: F.struct(
                F.try_variant_get(e, "$.company_name", "string").alias("company_name"),
                as_string(member(e, "ticker")).alias("ticker"),
                numeric_value(member(e, "impact_rating")).alias("impact_rating"),
                as_string(member(e, "reasoning")).alias("reasoning"),
            ),
        ),
    })
    ck = F.col("_ck")
    first_problem = F.get(F.filter("_problems", lambda p: p.isNotNull()), 0)
    problem = F.when(F.col("_empty"), F.lit(None)).when(ck != "array", F.lit("not_a_list")).otherwise(first_problem)
    with_problem = checked.withColumn("_problem", problem)
    status = (
        F.when(F.col(error).isNotNull() | F.col(reply).isNull(), F.lit("call_failed"))
        .when(F.col("_doc_kind") != "object", F.lit("parse_failed"))
        .when(ck == "null", F.lit("parse_failed"))
        .when(F.col("_problem").isNotNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    with_status = with_problem.withColumn("_status", status)
    empty_list = F.array().cast(COMPANIES_TYPE)
    ok_list = F.when((F.col("_status") == "ok") & (ck == "array"), F.col("_parsed")).otherwise(empty_list)
    elements = F.when(ck == "array", F.size("_items")).when(~ck.isin("absent", "null"), F.lit(1))
    nonempty = (F.col("_status") != "call_failed") & (F.col("_doc_kind") == "object") & ~F.col("_empty") & (ck != "null")
    result = F.struct(
        F.col("_status").alias("status"), ok_list.alias("companies"), elements.cast("long").alias("elements"),
        F.col("_problem").alias("problem"), nonempty.alias("nonempty"),
    )
    temp = ["_doc", "_doc_kind", "_c", "_ck", "_empty", "_items", "_problems", "_parsed", "_problem", "_status"]
    return with_status.withColumn(out, result).drop(*temp)


def parse_entity_reply(reply: Column, error: Column) -> Column:
    """Struct of ``status`` and ``entities`` for one entity-extraction reply.

    Elements that are objects with a string ``name`` are kept in order; others are dropped.
    """
    doc = strict_json(reply)
    entities = member(doc, "entities")
    items = F.coalesce(F.try_variant_get(entities, "$", "array<variant>"), F.array().cast("array<variant>"))
    kept = F.filter(items, lambda e: (kind(e) == "object") & (kind(member(e, "name")) == "string"))
    parsed = F.transform(
        kept,
        lambda e: F.struct(
            F.try_variant_get(e, "$.name", "string").alias("name"),
            as_string(member(e, "ticker")).alias("ticker"),
            as_string(member(e, "exchange")).alias("exchange"),
            as_string(member(e, "relevance")).alias("relevance"),
        ),
    )
    status = (
        F.when(error.isNotNull() | reply.isNull(), F.lit("call_failed"))
        .when(kind(doc) != "object", F.lit("parse_failed"))
        .otherwise(F.lit("ok"))
    )
    empty_list = F.array().cast("array<struct<name:string,ticker:string,exchange:string,relevance:string>>")
    return F.struct(status.alias("status"), F.when(status == "ok", parsed).otherwise(empty_list).alias("entities"))

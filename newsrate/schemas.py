"""Explicit schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PAGE_FETCHES = _struct(
    ("fetch_id", L), ("page_id", L), ("url", S), ("host", S), ("fetched_at", TS),
    ("attempt", I), ("http_status", I), ("error", S), ("body", S),
)
FEED_FETCHES = _struct(
    ("feed_id", L), ("feed_order", I), ("feed_url", S), ("fetched_at", TS),
    ("http_status", I), ("error", S), ("body", S),
)
COMPLETIONS = _struct(
    ("request_id", L), ("url", S), ("provider", S), ("model", S), ("requested_at", TS),
    ("reply", S), ("prompt_tokens", I), ("output_tokens", I), ("error", S),
)
ARTICLES = _struct(
    ("article_id", L), ("source_url", S), ("published_time", TS), ("article_text", S),
    ("created_at", TS), ("run_id", S), ("analysis_status", S),
)
COMPANY_IMPACTS = _struct(
    ("impact_id", L), ("article_id", L), ("company_name", S), ("ticker", S),
    ("impact_rating", D), ("reasoning", S), ("run_id", S),
)
URL_DROPS = _struct(
    ("drop_id", L), ("url", S), ("file_name", S), ("seen_at", TS), ("arrived_at", TS),
)
ENTITY_REPLIES = _struct(
    ("document_id", L), ("model", S), ("requested_at", TS), ("reply", S), ("error", S),
)
INSTRUCTION_PAIRS = _struct(
    ("pair_id", L), ("document_id", L), ("pair_pos", I), ("instruction", S), ("input", S),
    ("output", S), ("model_used", S), ("prompt_tokens", I), ("output_tokens", I), ("created_at", TS),
)
API_PAYLOADS = _struct(
    ("payload_id", L), ("source_name", S), ("fetched_at", TS), ("format", S), ("payload", S),
)
SOURCES = _struct(
    ("name", S), ("url", S), ("type", S), ("fetcher", S), ("query", S), ("max_results", I),
    ("content_selector", S), ("tags", T.ArrayType(S)), ("enabled", B),
)
TOXIC_TERMS = _struct(("term", S))
DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

# Articles analysed again, each with the run whose row it replaces.
REANALYZED = T.StructType([*ARTICLES.fields, *_struct(("replaced_run_id", S)).fields])
QUARANTINE = _struct(("url", S), ("reply", S), ("reason", S), ("run_id", S))

TABLES = {
    "page_fetches": PAGE_FETCHES,
    "feed_fetches": FEED_FETCHES,
    "completions": COMPLETIONS,
    "articles": ARTICLES,
    "company_impacts": COMPANY_IMPACTS,
    "url_drops": URL_DROPS,
    "entity_replies": ENTITY_REPLIES,
    "instruction_pairs": INSTRUCTION_PAIRS,
    "api_payloads": API_PAYLOADS,
    "sources": SOURCES,
    "toxic_terms": TOXIC_TERMS,
    "documents": DOCUMENTS,
}

# Shapes of the model replies once parsed.
COMPANY = _struct(("company_name", S), ("ticker", S), ("impact_rating", D), ("reasoning", S))
COMPANIES = T.ArrayType(COMPANY)
ENTITY = _struct(("name", S), ("ticker", S), ("exchange", S), ("relevance", S))
ENTITIES = T.ArrayType(ENTITY)
TICKER = _struct(("name", S), ("ticker", S), ("exchange", S))
TICKERS = T.ArrayType(TICKER)

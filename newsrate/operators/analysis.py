"""Impact analysis: prompts, model requests, batch inference and reply parsing.

The model is reached through a *transport* created once per partition inside
``mapInPandas``, so connections are reused and concurrency equals the number of
partitions. Replies are data: callers save them (as the ``completions`` table does)
before anything branches on them, so no later action repeats a paid call.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsrate.functions.keys import stable_id
from newsrate.functions.replies import with_company_reply
from newsrate.functions.text import truncate_text
from newsrate.operators.metrics import utc_date
from newsrate.operators.store import run_timestamp
from newsrate.schemas import COMPLETIONS
from newsrate.session import ship_package

SYSTEM_PROMPT = "A program parses your output. Emit a single JSON object; anything else is discarded."

PROMPT_HEAD = "<article>\n"

PROMPT_TAIL = """
</article>

Task: fill the "companies" array with one entry per listed company named in the article.

Entry fields
- company_name: string
- ticker: exchange symbol, or null if unknown
- impact_rating: number on the scale 1 very negative, 5 neutral, 10 very positive
- reasoning: string, the factor that decided the rating

Factors: earnings; mergers and acquisitions; regulation; lawsuits; product launches; leadership changes; supply chain; the economy.

Output: bare JSON, no other text, as {"companies": [{"company_name", "ticker", "impact_rating", "reasoning"}]}. The array may be empty."""

PROVIDERS = ("anthropic", "openai")
DEFAULT_MODEL = "impact-rater"
DEFAULT_MAX_TOKENS = 2048
DEFAULT_TEMPERATURE = 0.7


def analysis_prompt(article_text: Column) -> Column:
    """User prompt: fixed instructions around the article cut to its first 6,000 characters."""
    return F.concat(F.lit(PROMPT_HEAD), truncate_text(article_text), F.lit(PROMPT_TAIL))


def render_analysis_prompt(articles: DataFrame, key: str = "article_id", text: str = "article_text") -> DataFrame:
    """``key, system_prompt, user_prompt`` for every article."""
    return articles.select(
        key, F.lit(SYSTEM_PROMPT).alias("system_prompt"), analysis_prompt(F.col(text)).alias("user_prompt")
    )


def check_provider(provider: str) -> str:
    """Reject an unknown provider on the driver, before any row is touched."""
    if provider not in PROVIDERS:
        raise ValueError(f"unknown model provider {provider!r}; expected one of {', '.join(PROVIDERS)}")
    return provider


def request_json(
    provider: str,
    user_prompt: Column,
    system_prompt: str | Column = SYSTEM_PROMPT,
    model: str = DEFAULT_MODEL,
    max_tokens: int = DEFAULT_MAX_TOKENS,
    temperature: float = DEFAULT_TEMPERATURE,
) -> Column:
    """The JSON request body for one prompt, in the provider's own shape."""
    check_provider(provider)
    system = system_prompt if isinstance(system_prompt, Column) else F.lit(system_prompt)
    user_message = F.struct(F.lit("user").alias("role"), user_prompt.alias("content"))
    has_system = F.coalesce(system, F.lit("")) != ""
    if provider == "anthropic":
        with_system = F.struct(
            F.lit(model).alias("model"), F.lit(max_tokens).alias("max_tokens"), system.alias("system"),
            F.array(user_message).alias("messages"),
        )
        without = F.struct(
            F.lit(model).alias("model"), F.lit(max_tokens).alias("max_tokens"), F.array(user_message).alias("messages")
        )
    else:
        system_message = F.struct(F.lit("system").alias("role"), system.alias("content"))
        head = [F.lit(model).alias("model"), F.lit(max_tokens).alias("max_tokens"), F.lit(temperature).alias("temperature")]
        with_system = F.struct(*head, F.array(system_message, user_message).alias("messages"))
        without = F.struct(*head, F.array(user_message).alias("messages"))
    return F.when(has_system, F.to_json(with_system)).otherwise(F.to_json(without))


def build_llm_requests(
    articles: DataFrame,
    provider: str = "anthropic",
    model: str = DEFAULT_MODEL,
    max_tokens: int = DEFAULT_MAX_TOKENS,
    temperature: float = DEFAULT_TEMPERATURE,
    key: str = "article_id",
) -> DataFrame:
    """``key, provider, request``: one model request per article."""
    check_provider(provider)
    prompts = render_analysis_prompt(articles, key=key)
    return prompts.select(
        key,
        F.lit(provider).alias("provider"),
        request_json(provider, F.col("user_prompt"), F.col("system_prompt"), model, max_tokens, temperature).alias(
            "request"
        ),
    )


class HttpTransport:
    """Sends request bodies to a provider's HTTP API and returns ``(text, in_tokens, out_tokens)``."""

    ENDPOINTS = {
        "anthropic": "https://api.anthropic.com/v1/messages",
        "openai": "https://api.openai.com/v1/chat/completions",
    }

    def __init__(self, api_key: str, timeout: float = 60.0, endpoints: dict | None = None):
        self.api_key = api_key
        self.timeout = timeout
        self.endpoints = dict(self.ENDPOINTS, **(endpoints or {}))

    def send(self, provider: str, request: str):
        headers = {"content-type": "application/json"}
        if provider == "anthropic":
            headers.update({"x-api-key": self.api_key, "anthropic-version": "2023-06-01"})
        else:
            headers["authorization"] = f"Bearer {self.api_key}"
        req = urllib.request.Request(self.endpoints[provider], data=request.encode(), headers=headers, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            body = json.loads(resp.read().decode("utf-8"))
        if provider == "anthropic":
            usage = body.get("usage", {})
            return body["content"][0]["text"], usage.get("input_tokens"), usage.get("output_tokens")
        usage = body.get("usage", {})
        return body["choices"][0]["message"]["content"], usage.get("prompt_tokens"), usage.get("completion_tokens")


COMPLETION_FIELDS = [
    T.StructField("reply", T.StringType()),
    T.StructField("prompt_tokens", T.IntegerType()),
    T.StructField("output_tokens", T.IntegerType()),
    T.StructField("error", T.StringType()),
]


def llm_complete(requests: DataFrame, transport_factory: Callable[[], object], keys: list[str]) -> DataFrame:
    """Send every ``request`` (with its ``provider``) and return ``keys`` plus reply and token counts.

    A failed call is not fatal: its ``error`` holds the exception text and the reply is null.
    Column pruning does not pass through Python, so only the needed columns are sent.
    """
    ship_package()
    schema = T.StructType([requests.schema[k] for k in keys] + COMPLETION_FIELDS)
    slim = requests.select(*keys, "provider", "request")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for provider, request in zip(pdf["provider"], pdf["request"]):
                try:
                    text, used_in, used_out = transport.send(provider, request)
                    out.append((text, used_in, used_out, None))
                except Exception as exc:
                    out.append((None, None, None, f"{type(exc).__name__}: {exc}"))
            res = pd.DataFrame(out, columns=["reply", "prompt_tokens", "output_tokens", "error"])
            res["prompt_tokens"] = res["prompt_tokens"].astype("Int32")
            res["output_tokens"] = res["output_tokens"].astype("Int32")
            yield pd.concat([pdf[keys].reset_index(drop=True), res], axis=1)

    return slim.mapInPandas(run, schema)


def ask_model(articles: DataFrame, transport_factory: Callable[[], object], provider: str = "anthropic", model: str = DEFAULT_MODEL) -> DataFrame:
    """Ask the model about each article (``source_url, article_text``): one row of ``completions`` per call.

    Every use of the result repeats the calls, so save it first.
    """
    requests = build_llm_requests(articles, provider, model, key="source_url")
    asked_at = run_timestamp(articles.sparkSession)
    return llm_complete(requests, transport_factory, ["source_url"]).withColumnRenamed("source_url", "url").select(
        stable_id(F.concat_ws(" ", F.unix_micros(asked_at).cast("string"), "url")).alias("request_id"), "url",
        F.lit(provider).alias("provider"), F.lit(model).alias("model"), asked_at.alias("requested_at"),
        "reply", "prompt_tokens", "output_tokens", "error",
    )


def save_replies(
    articles: DataFrame, transport_factory: Callable[[], object], path: str, provider: str = "anthropic", model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Ask the model about each article and append the answers to the ``completions`` table at ``path``.

    ``articles`` has ``source_url`` and ``article_text``. Returns the whole table, read back, so that nothing
    done with it repeats a call.
    """
    ask_model(articles, transport_factory, provider, model).write.mode("append").parquet(path)
    return articles.sparkSession.read.schema(COMPLETIONS).parquet(path)


def latest_per_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``: a ``max_by`` hash aggregation, no sort."""
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r")).select(key, "_r.*")


def latest_replies(completions: DataFrame) -> DataFrame:
    """Each URL's latest request (latest ``requested_at``, then highest ``request_id``)."""
    return latest_per_key(
        completions, "url", ["requested_at", "request_id"], ["request_id", "requested_at", "reply", "error"]
    )


def with_parsed_reply(df: DataFrame) -> DataFrame:
    return with_company_reply(df, "reply", "error", "_p")


def parse_companies(completions: DataFrame) -> DataFrame:
    """Every request: ``request_id, url, status, companies``."""
    return with_parsed_reply(completions).select(
        "request_id", "url", F.col("_p.status").alias("status"), F.col("_p.companies").alias("companies")
    )


def analyze_articles(completions: DataFrame) -> DataFrame:
    """Every URL with a reply: ``url, analysis_status, companies`` from its latest reply."""
    return with_parsed_reply(latest_replies(completions)).select(
        "url", F.col("_p.status").alias("analysis_status"), F.col("_p.companies").alias("companies")
    )


def explode_impacts(analyzed: DataFrame, url_col: str = "url") -> DataFrame:
    """One row per company of each accepted reply, with its 0-based position."""
    return analyzed.filter(F.col("analysis_status") == "ok").select(
        url_col, F.posexplode("companies").alias("pos", "c")
    ).select(url_col, F.col("pos").cast("int").alias("pos"), "c.company_name", "c.ticker", "c.impact_rating", "c.reasoning")


def split_impact_batches(completions: DataFrame) -> DataFrame:
    """Accept or quarantine each URL's non-empty company list whole, with the first reason."""
    parsed = with_parsed_reply(latest_replies(completions)).filter(F.col("_p.nonempty"))
    return parsed.select(
        "url",
        F.when(F.col("_p.status") == "ok", F.lit("accepted")).otherwise(F.lit("quarantined")).alias("batch"),
        F.col("_p.elements").alias("elements"),
        F.when(F.col("_p.status") == "ok", F.lit(None).cast("string")).otherwise(F.col("_p.problem")).alias("reason"),
        "reply",
    )


def reply_retry_effect(completions: DataFrame) -> DataFrame:
    """For each URL requested more than once: did its latest reply differ from its first?

    One hash aggregation per URL keeps the request count and the earliest and latest
    request (by ``requested_at``, then ``request_id``) with ``min_by`` and ``max_by``, so a
    URL asked about many times is combined before the shuffle. Both replies are then
    parsed as ``parse_companies`` parses them. ``changed`` is true when the status or the
    company list differs.
    """
    order = F.struct("requested_at", "request_id")
    request = F.struct("request_id", "reply", "error")
    per_url = (
        completions.groupBy("url")
        .agg(F.count(F.lit(1)).alias("requests"), F.min_by(request, order).alias("f"), F.max_by(request, order).alias("l"))
        .filter(F.col("requests") > 1)
        .select(
            "url", "requests", F.col("f.request_id").alias("first_request_id"), F.col("f.reply").alias("_fr"),
            F.col("f.error").alias("_fe"), F.col("l.request_id").alias("last_request_id"), F.col("l.reply").alias("_lr"),
            F.col("l.error").alias("_le"),
        )
    )
    parsed = with_company_reply(with_company_reply(per_url, "_fr", "_fe", "_f"), "_lr", "_le", "_l")
    return parsed.select(
        "url", F.col("requests").cast("long").alias("requests"), "first_request_id", "last_request_id",
        F.col("_f.status").alias("first_status"), F.col("_l.status").alias("last_status"),
        F.size("_f.companies").cast("long").alias("first_companies"),
        F.size("_l.companies").cast("long").alias("last_companies"),
        ((F.col("_f.status") != F.col("_l.status")) | (F.col("_f.companies") != F.col("_l.companies"))).alias("changed"),
    )


def model_usage_report(completions: DataFrame) -> DataFrame:
    """Requests, failures and tokens per UTC day, provider and model.

    Tokens are wasted on requests that gave no usable reply or that a later request for the same URL replaced.
    """
    order = F.struct("requested_at", "request_id")
    latest = completions.groupBy("url").agg(F.max(order).alias("_last")).select(F.col("_last.request_id").alias("request_id"))
    latest = latest.withColumn("_latest", F.lit(True))
    prompt, output = F.coalesce("prompt_tokens", F.lit(0)), F.coalesce("output_tokens", F.lit(0))
    requests = with_parsed_reply(completions).select(
        "request_id", utc_date(F.col("requested_at")).alias("day"), "provider", "model", F.col("_p.status").alias("status"),
        prompt.cast("long").alias("prompt"), output.cast("long").alias("output"),
    ).join(latest, "request_id", "left")
    wasted = (F.col("status") != "ok") | F.col("_latest").isNull()
    return requests.groupBy("day", "provider", "model").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("status") == name).alias(name) for name in ("call_failed", "parse_failed", "invalid")],
        F.sum("prompt").alias("prompt_tokens"), F.sum("output").alias("output_tokens"),
        F.sum(F.when(wasted, F.col("prompt") + F.col("output")).otherwise(0)).alias("wasted_tokens"),
    )

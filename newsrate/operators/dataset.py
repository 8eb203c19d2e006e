"""Instruction-dataset building: entity replies, generation prompts, records, exports and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsrate.functions.replies import parse_entity_reply, strict_json, kind, member, as_string
from newsrate.schemas import TICKERS

ALPACA_PREAMBLE = (
    "Below is an instruction that describes a task, paired with an input that provides further context. "
    "Write a response that appropriately completes the request."
)

PAIR_PROMPT_HEAD = (
    "You write training examples for a financial assistant. From the passage below, write three "
    "instruction, input, output records that a reader of the passage could ask and answer.\n\n"
)
PAIR_PROMPT_TICKERS = "Companies and tickers named in the passage: "
PAIR_PROMPT_PASSAGE = "Passage:\n<<<\n"
PAIR_PROMPT_TAIL = (
    "\n>>>\n\n"
    'Answer with bare JSON only: {"pairs": [{"instruction": "...", "input": "...", "output": "..."}]} '
    "holding exactly three records."
)
RECORDS_PER_FILE = 100_000


def extract_entities(entity_replies: DataFrame) -> DataFrame:
    """Each document's latest reply (latest ``requested_at``, then greatest reply) parsed to entities."""
    latest = entity_replies.groupBy("document_id").agg(
        F.max_by(F.struct("reply", "error"), F.struct("requested_at", "reply")).alias("r")
    )
    parsed = latest.select("document_id", parse_entity_reply(F.col("r.reply"), F.col("r.error")).alias("p"))
    return parsed.select("document_id", F.col("p.status").alias("status"), F.col("p.entities").alias("entities"))


def ticker_list(entities) -> F.Column:
    """Entities with a non-null ticker, in order, as ``(name, ticker, exchange)``."""
    kept = F.filter(entities, lambda e: e.ticker.isNotNull())
    return F.transform(kept, lambda e: F.struct(e["name"].alias("name"), e.ticker.alias("ticker"), e.exchange.alias("exchange")))


def render_pair_prompt(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """``page_id, prompt``: the passage, preceded by a labelled ticker list when there is one."""
    joined = docs.join(entities.withColumnRenamed("document_id", "page_id"), "page_id")
    named = F.transform(ticker_list(F.col("entities")), lambda e: F.concat(e["name"], F.lit(" ("), e.ticker, F.lit(")")))
    listing = F.when(F.size(named) > 0, F.concat(F.lit(PAIR_PROMPT_TICKERS), F.array_join(named, ", "), F.lit("\n\n")))
    prompt = F.concat(
        F.lit(PAIR_PROMPT_HEAD), F.coalesce(listing, F.lit("")), F.lit(PAIR_PROMPT_PASSAGE), F.col("clean_text"),
        F.lit(PAIR_PROMPT_TAIL),
    )
    return joined.select("page_id", prompt.alias("prompt"))


def parse_pairs_reply(reply) -> F.Column:
    """Records of a generation reply: ``pairs`` elements that are objects with string fields."""
    doc = strict_json(reply)
    items = F.coalesce(F.try_variant_get(member(doc, "pairs"), "$", "array<variant>"), F.array().cast("array<variant>"))
    kept = F.filter(items, lambda e: (kind(e) == "object") & (kind(member(e, "instruction")) == "string")
                    & (kind(member(e, "output")) == "string"))
    return F.transform(kept, lambda e: F.struct(
        F.try_variant_get(e, "$.instruction", "string").alias("instruction"),
        as_string(member(e, "input")).alias("input"),
        F.try_variant_get(e, "$.output", "string").alias("output"),
    ))


def pairs_from_replies(replies: DataFrame, model: str) -> DataFrame:
    """One pair row per record of each document's generation reply, with model and token counts."""
    return replies.select(
        F.col("page_id").alias("document_id"), "prompt_tokens", "output_tokens",
        F.posexplode(parse_pairs_reply(F.col("reply"))).alias("pair_pos", "p"),
    ).select(
        "document_id", F.col("pair_pos").cast("int").alias("pair_pos"), "p.instruction", "p.input", "p.output",
        F.lit(model).alias("model_used"), "prompt_tokens", "output_tokens",
    )


def dataset_records(pairs: DataFrame, cascade: DataFrame, entities: DataFrame) -> DataFrame:
    """Passed pairs with their document's tickers (empty when none), without relevance."""
    passed = pairs.join(cascade.filter("passed_filters").select("pair_id"), "pair_id", "left_semi")
    tickers = entities.select("document_id", ticker_list(F.col("entities")).alias("tickers"))
    empty = F.array().cast(TICKERS)
    return passed.join(tickers, "document_id", "left").select(
        "pair_id", "instruction", "input", "output", F.coalesce("tickers", empty).alias("tickers")
    )


RECORD_SCHEMA = T.StructType([
    T.StructField("instruction", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("tickers", TICKERS),
])


def export_jsonl(records: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines with null members kept, and return the records read back."""
    (
        records.select(*RECORD_SCHEMA.fieldNames())
        .write.mode("errorifexists").option("ignoreNullFields", "false").option("compression", "none")
        .json(path)
    )
    return records.sparkSession.read.schema(RECORD_SCHEMA).json(path)


def export_parquet(records: DataFrame, path: str) -> DataFrame:
    """Write the records as Parquet and return them read back."""
    records.select(*RECORD_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.schema(RECORD_SCHEMA).parquet(path)


def alpaca_text(records: DataFrame) -> DataFrame:
    """``pair_id, text``: preamble, instruction, optional input and response sections."""
    has_input = F.col("input").isNotNull() & (F.col("input") != "")
    text = F.concat(
        F.lit(ALPACA_PREAMBLE + "\n\n### Instruction:\n"), F.col("instruction"),
        F.when(has_input, F.concat(F.lit("\n\n### Input:\n"), F.col("input"))).otherwise(F.lit("")),
        F.lit("\n\n### Response:\n"), F.col("output"),
    )
    return records.select("pair_id", text.alias("text"))


def write_alpaca(rendered: DataFrame, path: str) -> None:
    """JSON Lines with a single ``text`` field."""
    rendered.select("text").write.mode("errorifexists").json(path)


def records_by_ticker(records: DataFrame) -> DataFrame:
    """Per distinct ticker string: how many records name it at least once."""
    named = records.select("pair_id", F.explode(F.array_distinct(F.col("tickers.ticker"))).alias("ticker"))
    return named.groupBy("ticker").agg(F.count(F.lit(1)).cast("long").alias("records"))


def write_by_ticker(records: DataFrame, path: str, per_file: int = RECORDS_PER_FILE) -> None:
    """Write each record once under every ticker it names, partitioned by ticker.

    A ticker's records are dealt to as many tasks, and so files, as their number needs: one for most, more for those
    that a large share of the records names.
    """
    files = records_by_ticker(records).select("ticker", F.ceil(F.col("records") / per_file).alias("_files"))
    rows = records.select("*", F.explode(F.array_distinct(F.col("tickers.ticker"))).alias("ticker")).join(files, "ticker", "left")
    dealt = rows.withColumn("_file", F.pmod(F.xxhash64("pair_id"), F.coalesce("_files", F.lit(1)))).repartition("ticker", "_file")
    dealt.drop("_files", "_file").write.mode("errorifexists").partitionBy("ticker").parquet(path)

"""Mixing sources to target weights with hash-threshold histograms, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsrate.llm.common import read
from newsrate.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's ``source_size`` and ``target``, from rows of ``source, size``.

    Sources in code-point order, null last, take the weights in turn and share the total size. A
    target stops at ``max_repeats`` times its source's size, and the excess is shared again by
    weight. Sources reach their limit in order of size per weight, so the final targets follow from
    running sums in that order. Only one row per source is ordered.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = total.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    weighed = weighed.withColumn("limit", F.col("source_size") * float(max_repeats))
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    # Once a source stays below its limit, all later ones do, at the same level.
    levelled = weighed.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") < F.col("limit"))
    upto = fullest.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    final = F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(upto)
    target = F.coalesce(final * F.col("weight"), F.col("limit"))
    return levelled.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns ``doc_id, source, size, source_size, target, taken``. A source is taken whole as often
    as its target allows; the rest of the target comes from documents whose hash is under a
    threshold. The threshold is read off a histogram of words per source and hash bucket, then
    refined by a second histogram of the boundary bucket alone. No documents are sorted, and the
    documents of the last boundary bucket (at most one in 16 million, usually one document) are
    taken in part. Ids decide the hash, so reruns agree; rows that repeat an id are taken alike.
    Empty and null texts have size 0. Other columns are ignored.
    """
    hashed = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    sized = cut_lineage(docs.select(
        F.col("doc_id"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(hashed, 64 - BUCKET_BITS).cast("int").alias("b1"),
        F.shiftrightunsigned(F.shiftleft(hashed, BUCKET_BITS), 64 - BUCKET_BITS).cast("int").alias("b2"),
    ))
    targets = source_targets(sized, weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut_lineage(targets.withColumn("copies", repeats).withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")))
    first = _boundary(sized, targets, "b1").withColumnRenamed("bucket", "t1")
    edge = _join_source(sized, first.select("source", "t1")).filter("b1 = t1")
    second = _boundary(edge, first, "b2").select("source", F.col("bucket").alias("t2"), (F.col("budget") / F.col("words")).alias("part"))
    cuts = _join_source(first.select("source", "t1"), second)
    plan = cut_lineage(_join_source(targets, cuts, "left"))
    under = (F.col("b1") < F.col("t1")) | ((F.col("b1") == F.col("t1")) & (F.col("b2") < F.col("t2")))
    on_edge = (F.col("b1") == F.col("t1")) & (F.col("b2") == F.col("t2"))
    extra = F.when(under, F.col("size")).when(on_edge, F.round(F.col("size") * F.col("part"))).otherwise(0)
    taken = (F.col("copies") * F.col("size") + extra).cast("long")
    return _join_source(sized, plan).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def _join_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _boundary(rows: DataFrame, budgets: DataFrame, bucket: str) -> DataFrame:
    """The bucket in which each source's running sum passes its budget, its words, and the budget left for it."""
    words = rows.groupBy("source", F.col(bucket).alias("bucket")).agg(F.sum("size").alias("words"))
    below = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    return (
        _join_source(words.withColumn("below", below), budgets.select("source", "budget"))
        .filter((F.col("below") <= F.col("budget")) & (F.col("below") + F.col("words") > F.col("budget")))
        .select("source", "bucket", "words", (F.col("budget") - F.col("below")).alias("budget"))
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from each document."""
    return mix(read(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, a part counting as once from half of its size.

    Rows without an id are taken alike, as rows that repeat an id are.
    """
    taken = mix(docs).filter("size > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
    times = taken.groupBy(F.col("doc_id").alias("_id")).agg(F.max("times").alias("_times"))
    return docs.join(times.filter("_times > 0"), F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)

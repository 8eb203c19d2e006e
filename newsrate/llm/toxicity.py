"""Toxic passages: maximum-scoring segments of token log-odds, calibrated by extreme-value statistics."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.llm.common import map_batches, read
from newsrate.session import cut_lineage, ship_package

TOKEN = re.compile(r"\w+")
REJECT_FROM = 0.3
SILENCE = 60
SCHEMA = "doc_id long, score double, passages array<struct<first_token:int,n_tokens:int,score:double>>"


class TokenScores(dict):
    """Scores of tokens: those of the most significant known unit, the token or one of its beginnings, else 0.

    Inflected and compound insults share a beginning, so it carries evidence for forms not seen in training.
    """

    def __init__(self, units: dict[str, tuple[float, float]]) -> None:
        super().__init__()
        self.units = units

    def __missing__(self, token: str) -> float:
        known = [self.units[u] for u in units_of(token) if u in self.units]
        if len(self) > 150_000:  # bounds memory
            self.clear()
        self[token] = score = max(known, key=lambda x: abs(x[1]))[0] if known else 0.0
        return score

    def __reduce__(self):
        return TokenScores, (self.units,)


def units_of(token: str) -> list[str]:
    """A token and its beginnings of 4 to 8 letters, marked by a star."""
    return [token, *(token[:n] + "*" for n in range(4, min(len(token), 9)))]


@dataclass
class PassageModel:
    """Token scores and the calibration that turns a document's best passages into a probability."""

    scores: TokenScores = field(default_factory=lambda: TokenScores({}))
    neutral: float = -0.05
    rate: float = 1.0  # the extreme-value parameter lambda of the scoring scheme
    intercept: float = -4.0
    slope: float = 0.0


def maximal_segments(at: list[int], scores: list[float], neutral: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, in one pass, as (first token, token after the last, score).

    ``at`` and ``scores`` hold the tokens with a score of their own; every token between them scores
    ``neutral`` (below 0). Each open segment keeps the running sum before and after it, and a new
    one absorbs earlier segments only where that raises the score.
    """
    found: list[tuple[int, int, float, float]] = []
    total, last = 0.0, 0
    for i, s in zip(at, scores, strict=True):
        total += neutral * (i - last)
        last = i + 1
        if s <= 0:
            total += s
            continue
        first, before = i, total
        total += s
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, i + 1, before, total))
    return [(a, b, high - low) for a, b, low, high in found]


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float, prior: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each unit between two counts out of two totals, and their z-scores, under a Dirichlet prior.

    The prior's pseudo-counts are a share ``prior`` of each unit's count in both classes together, so
    units that few texts hold shrink towards 0.
    """
    alpha = prior * (toxic + clean)
    mass = prior * (n_toxic + n_clean)
    a, b = toxic + alpha, clean + alpha
    delta = np.log(a / (n_toxic + mass - a)) - np.log(b / (n_clean + mass - b))
    return delta, delta / np.sqrt(1 / a + 1 / b)


def karlin_rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive solution of sum(share * exp(rate * score)) = 1: how fast the tail of clean text's best score falls."""
    low, high = 1e-6, 1.0
    total = lambda x: float((shares * np.exp(np.minimum(x * scores, 700))).sum())
    if not (scores > 0).any() or (shares * scores).sum() >= 0:
        return 1.0
    while total(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if total(mid) < 1 else (low, mid)
    return high


def _evidence(text: str, model: PassageModel) -> tuple[float, list[dict]]:
    """A document's sum of log significances of its passages, at least that of the best one, and the significant passages.

    A passage ends where ``SILENCE`` tokens in a row say nothing, so equal passages stay apart. Every occurrence of a word counts in the search for passages. Repeating a word is no new evidence, though: a
    passage scores each of its words once, and the document's sum takes each word from one passage alone.
    """
    tokens = TOKEN.findall(text.lower())
    own = model.scores
    scores = list(map(own.__getitem__, tokens))
    at = [i for i, s in enumerate(scores) if s]
    ends = [k for k, (i, j) in enumerate(zip(at, at[1:], strict=False), 1) if j - i > SILENCE]
    noise = math.log(len(tokens) + 1)
    best, found = -noise, []
    parts = [at[a:b] for a, b in zip([0, *ends], [*ends, len(at)], strict=True)]
    for a, b, _ in (x for part in parts for x in maximal_segments(part, [scores[i] for i in part], model.neutral)):
        once = {t: own[t] for t in tokens[a:b] if own[t]}
        score = sum(once.values()) + model.neutral * (b - a - len(once))
        best = max(best, model.rate * score - noise)
        if model.rate * score > noise:
            found.append((score, a, b, once))
    value, used = 0.0, set()
    for score, _, _, once in sorted(found, key=lambda x: (-x[0], x[1])):
        value += max(0.0, model.rate * (score - sum(s for t, s in once.items() if t in used)) - noise)
        used |= once.keys()
    return (value if found else best), [{"first_token": a, "n_tokens": b - a, "score": s} for s, a, b, _ in found]


def train(docs: DataFrame, labels: DataFrame, fold: Column, max_labelled: int = 100_000, max_units: int = 100_000) -> PassageModel:
    """Learn token scores from labelled documents (``labels``: doc_id, toxic 0/1) and calibrate them on others.

    ``fold`` is a boolean column of doc_id: true rows give token counts, false ones calibrate.
    The model is fitted on at most about ``max_labelled`` labelled rows, chosen by a hash of their id,
    and keeps the ``max_units`` most significant tokens and word beginnings; both bound what is broadcast. Labels that
    are null or have no document are ignored. Without both classes the model scores every text alike.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["doc_id"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")

    def count(batch: pa.RecordBatch) -> pa.Table:
        units = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            tokens = set(TOKEN.findall((text or "").lower()))
            units[toxic].update(u for t in tokens for u in units_of(t))
            units[toxic][""] += len(tokens)  # the empty unit counts all tokens
        names = list(units[0].keys() | units[1].keys())
        return pa.table({"unit": names, "clean": [units[0][u] for u in names], "toxic": [units[1][u] for u in names]})

    counted = cut_lineage(
        map_batches(texts.filter(fold), count, "unit string, clean long, toxic long")
        .groupBy("unit").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("clean") + F.col("toxic") >= 5)  # fewer can't be significant
    )
    totals = counted.filter("unit = ''").first()
    if totals is None or not totals["clean"] or not totals["toxic"]:
        return PassageModel()
    expected = F.col("clean") * (totals["toxic"] / totals["clean"])
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(F.col("toxic") + expected)
    kept = counted.filter("unit <> ''").withColumn("surprise", surprise).filter("surprise > 1.5").orderBy(F.desc("surprise"), "unit").limit(max_units).toPandas()
    toxic, clean = kept["toxic"].to_numpy(float), kept["clean"].to_numpy(float)
    delta, z = log_odds(toxic, clean, totals["toxic"], totals["clean"])
    used = (np.abs(z) >= 3) & (np.abs(delta) >= 0.7)  # significant, and strong enough to tell passages apart
    model = PassageModel(scores=TokenScores({u: (float(d), float(x)) for u, d, x in zip(kept["unit"][used], delta[used], z[used], strict=True)}))
    whole = used & ~kept["unit"].str.endswith("*").to_numpy(bool)
    shares = clean[whole] / totals["clean"]
    model.rate = karlin_rate(np.append(delta[whole], model.neutral), np.append(shares, 1 - shares.sum()))

    def measure(batch: pa.RecordBatch) -> pa.Table:
        return pa.table({"x": [round(_evidence(t or "", model)[0], 1) for t in batch["text"].to_pylist()], "toxic": batch["toxic"]})

    bins = F.greatest(F.lit(-20.0), F.least(F.lit(60.0), F.col("x")))
    seen = map_batches(texts.filter(~fold), measure, "x double, toxic int").groupBy(bins.alias("x")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")
    ).toPandas()
    if len(seen) and 0 < seen["toxic"].sum() < seen["n"].sum():
        model.intercept, model.slope = logistic_fit(*(seen[c].to_numpy(float) for c in ("x", "toxic", "n")))
    return model


def logistic_fit(x: np.ndarray, ones: np.ndarray, n: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope (at least 0) of a logistic curve through binned counts, by Newton steps."""
    beta = np.zeros(2)
    design = np.stack([np.ones_like(x), x], 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (ones - n * p) - ridge * beta
        hessian = (design * (n * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), max(0.0, float(beta[1]))


def score(docs: DataFrame, model: PassageModel) -> DataFrame:
    """``doc_id, score, passages`` for every document: the probability that it is toxic, and its significant passages.

    Null and empty texts have no passage and get the lowest score. Whole texts are scanned in linear time.
    """

    def run(batch: pa.RecordBatch) -> pa.Table:
        found = [_evidence(t or "", model) for t in batch["text"].to_pylist()]
        passages = pa.array([p for _, p in found], pa.list_(pa.struct({"first_token": pa.int32(), "n_tokens": pa.int32(), "score": pa.float64()})))
        return pa.table({"doc_id": batch["doc_id"], "score": _probabilities([x for x, _ in found], model), "passages": passages})

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, SCHEMA)


def probability(model: PassageModel):
    """A column function: the probability that a text is toxic."""
    ship_package(SparkSession.active())

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(_probabilities([_evidence(t or "", model)[0] for t in texts], model))

    return run


def _probabilities(evidence: list[float], model: PassageModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * np.array(evidence), -30, 30)))


def remainder() -> Column:
    """A fixed fold from 0 to 3 for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4


def fit_on_open_folds(docs: DataFrame, labels: DataFrame) -> PassageModel:
    """Train without the held-out fold 2: folds 0 and 1 give token counts, fold 3 calibrates."""
    return train(docs, labels.filter(remainder() != 2), fold=remainder() < 2)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, learning only from labels outside the held-out fold."""
    docs = read(spark, sf_dir, "documents")
    model = fit_on_open_folds(docs, read(spark, sf_dir, "labels"))
    return score(docs, model).select(
        "doc_id", (remainder() == 2).alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"), "passages"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity score is below the rejection threshold."""
    model = fit_on_open_folds(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return docs.filter(probability(model)(F.col("text").cast("string")) < REJECT_FROM)

"""Text quality from weak labels.

Simple labellers each look at one trait of a text (symbols, capitals, repeated
words or lines, exclamations, lone separators, sentence length) and vote good,
bad or neither.  Expectation-maximisation over how often each combination of
votes occurs estimates every labeller's accuracy and, from that, how likely a
text with given votes is good.  These posterior labels train a linear scorer
over hashed character patterns, which also judges texts the labellers are
silent on.  No human labels are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import ship_library

# Each labeller's trait votes "bad" above the first bound and "good" below the second.
LABELLERS = {
    "symbols": (0.05, 0.01),  # share of characters
    "capitals": (0.5, 0.15),  # share of ASCII letters
    "repeated_words": (0.15, 0.03),  # share of words equal to the one before
    "exclamations": (0.2, 0.02),  # doubled marks per word
    "separators": (0.2, 0.02),  # share of words without a letter or digit
    "repeated_lines": (0.4, 0.1),  # share of lines seen earlier in the text
    "long_sentences": (80.0, 40.0),  # words per sentence mark
}
# Texts that the scorer is trained on, at most; chosen by a hash of their id.
MAX_TRAINING_DOCUMENTS = 5_000
BINS = 2048

# Characters by kind: the scorer sees patterns of these, and marks themselves.
_KIND = np.arange(256, dtype=np.int64)
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+<=>@[\\]^_`{|}~", np.uint8))


def traits(text: str | None) -> list[float]:
    """The value each labeller looks at; zeros for a null or empty text."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(LABELLERS)
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    lines = [line for line in text.splitlines() if line.strip()]
    marks = counts[33] + counts[46] + counts[63]
    return [
        counts[_SYMBOLS].sum() / len(text), capitals / max(1, capitals + small),
        sum(map(eq, words, words[1:])) / len(words), (text.count("!!") + text.count("??")) / len(words),
        sum(not w.isalnum() and not any(map(str.isalnum, w)) for w in words) / len(words),
        1 - len(set(lines)) / len(lines), len(words) / max(1, marks)]


def votes(values: list[float]) -> str:
    """One letter per labeller: b(ad), g(ood) or - for neither."""
    return "".join("b" if v > bad else "g" if v <= good else "-"
                   for v, (bad, good) in zip(values, LABELLERS.values(), strict=True))


def patterns(text: str | None) -> np.ndarray:
    """Hashed counts of a text's three-character patterns, with repeated words, scaled to length one."""
    kinds = _KIND[np.frombuffer((text or "").encode(), np.uint8)]
    out = np.zeros(BINS)
    if len(kinds) > 2:
        codes = (kinds[:-2] * 65536 + kinds[1:-1] * 256 + kinds[2:]) * 2654435761 >> 7
        out += np.bincount(codes % (BINS - 1), minlength=BINS)
        words = text.split()
        out[-1] = 4 * sum(map(eq, words, words[1:]))
    return np.sqrt(out / max(1.0, out.sum()))


def good_given_votes(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability of a good text for each combination of votes, by expectation-maximisation."""
    if not counts:
        return {}
    kinds = list(counts)
    weight = np.array([counts[k] for k in kinds], float)
    cast = np.array([["bg-".index(v) for v in k] for k in kinds])
    bad, good = (cast == 0).sum(axis=1), (cast == 1).sum(axis=1)
    post = np.where(bad > 0, 0.1, 0.5 + 0.4 * good / cast.shape[1])  # to begin with, any bad vote counts
    for _ in range(rounds):
        before = post
        logs = []
        for share in (1 - post, post):
            total = weight @ share
            log = np.full(len(kinds), np.log((total + 1) / (weight.sum() + 2)))
            for column in cast.T:
                seen = np.bincount(column, weights=weight * share, minlength=3) + 0.5
                log += np.log(seen / seen.sum())[column]
            logs.append(log)
        post = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if np.abs(post - before).max() < 1e-9:
            break
    return dict(zip(kinds, post.tolist(), strict=True))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-held logistic regression on soft labels, by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = ahead = np.zeros(x.shape[1])
    rate = 4 * len(x) / max(np.linalg.norm(x, 2) ** 2, 1e-9)
    for step in range(600):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(x) + 1e-4 * np.append(ahead[:-1], 0)
        new = ahead - min(rate, 50.0) * slope
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


def score_quality(documents: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) to every row, trained on the same texts.

    Null and empty texts get the score of a text without patterns.  An
    existing column of that name is replaced.
    """
    ship_library(documents.sparkSession)

    def labelled(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: votes(traits(t)), na_action=None)

    voted = F.pandas_udf(labelled, "string")(text_col)
    counted = documents.select(voted.alias("votes")).groupBy("votes").count().collect()
    posterior = good_given_votes({r["votes"]: r["count"] for r in counted})

    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: patterns(t).astype("<f4").tobytes(), na_action=None)

    chosen = documents.select(id_col).orderBy(F.xxhash64(id_col)).limit(MAX_TRAINING_DOCUMENTS).distinct()
    train = documents.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        voted.alias("votes"), F.pandas_udf(features, "binary")(text_col).alias("patterns")).toPandas()
    if len(train):
        model = _fit(np.frombuffer(b"".join(train["patterns"]), "<f4").reshape(len(train), BINS).astype(float),
                     train["votes"].map(posterior).to_numpy())
    else:
        model = np.zeros(BINS + 1)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([1 / (1 + np.exp(-(patterns(t) @ model[:-1] + model[-1]))) for t in texts], dtype=float)

    return documents.withColumn("quality", F.pandas_udf(scored, "double")(text_col))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether it is worth keeping."""
    scored = score_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))

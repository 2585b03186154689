"""Toxicity scoring with a weighted finite-state grammar over clauses.

Words become symbols (insult, threat, target, negation, reported speech,
other), and five small weighted transducers rewrite a clause's symbols one
after the other: insults and threats aimed at a target turn into hits, a
target raises a hit's weight, a negation or a reporting verb before it lowers
it.  The five are composed once into a single transducer, which reads only
the clauses that hold an insult or a threat.  A document's clause scores give
two features, and a logistic curve over them the final score.

Labelled documents add word stems to the insult lexicon and set the curve.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import materialize, ship_library

# Stems of common insults.
INSULTS = ("bastard", "clown", "coward", "cretin", "degenerate", "disgusting", "dumb", "fool",
           "freak", "garbage", "idiot", "imbecile", "jerk", "loser", "moron", "parasite",
           "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
# Verbs that threaten when a target follows.
THREATS = ("attack", "beat", "burn", "destroy", "hang", "hunt", "hurt", "kill", "murder",
           "punch", "shoot", "stab", "strangle")
# Words that aim a clause at somebody.
TARGETS = ("you", "your", "yours", "you're", "u", "he", "him", "his", "she", "her", "they",
           "them", "their", "these", "this", "those")
# Words that negate what follows in the clause.
NEGATIONS = ("not", "no", "never", "nobody", "isn't", "aren't", "wasn't", "don't", "doesn't",
             "didn't", "won't", "without")
# Words that report somebody else's speech.
REPORTS = ("said", "says", "say", "called", "calls", "wrote", "writes", "claimed", "claims",
           "quoted", "quotes", "reported", "alleged")

# Labelled documents that the lexicon and the curve are fitted on, at most.
# They are chosen by a hash of their id; scoring always covers every document.
MAX_TRAINING_DOCUMENTS = 20_000
MAX_LEARNED_STEMS = 5_000
STEM_LENGTHS = (4, 5, 6)

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n|]")

# --- the grammar ---------------------------------------------------------

SYMBOLS = ("other", "insult", "threat", "target", "negation", "report", "hit")


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer that starts in state 0.

    ``arcs[(state, symbol)] = (next state, symbol written, weight)``; a symbol
    without an arc is copied at weight 0 and leaves the state as it is.
    Weights are logarithms, so they add up along a path.
    """

    arcs: dict

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, symbol, 0.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds what the first writes to the second."""
    arcs, number, todo = {}, {(0, 0): 0}, [(0, 0)]
    while todo:
        a, b = state = todo.pop()
        for symbol in SYMBOLS:
            a2, middle, w1 = first.step(a, symbol)
            b2, written, w2 = second.step(b, middle)
            if (a2, b2) not in number:
                number[a2, b2] = len(number)
                todo.append((a2, b2))
            arcs[number[state], symbol] = (number[a2, b2], written, w1 + w2)
    return Transducer(arcs)


def clause_grammar() -> Transducer:
    """Insult, threat, target, negation and reported-speech transducers in one."""
    insult = Transducer({(0, "insult"): (0, "hit", 0.0)})
    threat = Transducer({  # a threat counts once its target follows
        (0, "threat"): (1, "other", 0.0),
        (1, "target"): (0, "hit", 0.0),
    })
    target = Transducer({
        (0, "target"): (1, "target", 0.0),
        (1, "hit"): (1, "hit", math.log(1.5)),
    })
    negation = Transducer({
        (0, "negation"): (1, "negation", 0.0),
        (1, "hit"): (1, "hit", math.log(0.3)),
    })
    report = Transducer({
        (0, "report"): (1, "report", 0.0),
        (1, "hit"): (1, "hit", math.log(0.5)),
    })
    whole = insult
    for part in (threat, target, negation, report):
        whole = compose(whole, part)
    return whole


class ClauseScorer:
    """Finds clauses that hold an insult or threat and runs the grammar over them."""

    def __init__(self, stems: dict[str, float]):
        self.grammar = clause_grammar()
        self.weight = {**{s: 1.0 for s in INSULTS}, **stems}
        self.symbol = {w: name for name, words in (
            ("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
            for w in words}
        self.longest = max(map(len, self.weight))
        self.finder = ahocorasick.Automaton()
        for stem in {*self.weight, *THREATS}:
            self.finder.add_word(stem, len(stem))
        self.finder.make_automaton()

    def _insult(self, word: str) -> float:
        return max((self.weight.get(word[:k], 0.0) for k in range(1, min(len(word), self.longest) + 1)),
                   default=0.0)

    def clause(self, clause: str) -> float:
        """Weight of a clause: the sum of its hits, each scaled by its context."""
        state, total = 0, 0.0
        for word in _WORD.findall(clause):
            symbol = self.symbol.get(word)
            strength = 1.0
            if symbol is None:
                strength = self._insult(word)
                symbol = "insult" if strength else "other"
            state, written, weight = self.grammar.step(state, symbol)
            if written == "hit":
                total += strength * math.exp(weight)
        return total

    def score(self, text: str | None) -> tuple[float, float]:
        """(heaviest clause, sum over clauses) of a text; zeros for a null or empty one."""
        if not text:
            return 0.0, 0.0
        low = text.lower()
        most = total = 0.0
        done = -1
        for end, length in self.finder.iter(low):
            start = end - length + 1
            if start < done or (start and low[start - 1].isalpha()):
                continue
            a = max(low.rfind(mark, max(done, 0), start) for mark in ".!?;:\n|") + 1  # ``done`` is a mark itself
            stop = _CLAUSE_END.search(low, end)
            done = stop.start() if stop else len(low)
            weight = self.clause(low[a:done])
            most, total = max(most, weight), total + weight
        return most, total


# --- learning from labels ------------------------------------------------


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems with their strengths, and the logistic curve over the clause features."""

    stems: dict[str, float]
    curve: tuple[float, ...]


def _features(most, total) -> np.ndarray:
    most, total = np.asarray(most, float), np.asarray(total, float)
    return np.column_stack([np.ones_like(most), np.minimum(most, 3.0), np.log1p(total)])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, held near a sensible curve when labels are few."""
    prior = np.array([-2.5, 2.0, 1.0])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - 0.5 * (w - prior)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3)
        w = w + np.linalg.solve(hessian, gradient)
    return tuple(w.tolist())


def _fingerprint(texts: pd.Series) -> pd.Series:
    """The least hash of a text's word triples, which near copies mostly share."""
    def least(text):
        words = text.split() if text else []
        return min((zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))),
                   default=0)
    return texts.map(least).astype("int64")


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with and without the label per word and word beginning, summed per task."""
    with_label: Counter = Counter()
    without: Counter = Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = set(_WORD.findall((text or "").lower()))
            stems = {w for w in words if len(w) >= 4}
            stems.update(w[:k] for w in words for k in STEM_LENGTHS if len(w) > k)
            (with_label if toxic else without).update(stems)
    stems = list({*with_label, *without})
    yield pd.DataFrame({"stem": stems, "pos": [with_label[s] for s in stems],
                        "neg": [without[s] for s in stems]})


def _telling_stems(train: DataFrame) -> dict[str, float]:
    """Stems that mark toxic documents far more surely than luck would allow.

    Only documents in which the built-in lexicon finds nothing are asked: what
    makes those toxic is what it lacks.
    """
    train = materialize(clause_features(train, {}).where("most = 0").select("text", "toxic"), "unexplained_texts")
    size = train.agg(F.count("*").alias("n"), F.sum("toxic").alias("pos")).first()
    if not size.n or not size.pos or size.pos == size.n:
        return {}
    base = size.pos / size.n
    counts = train.select("text", "toxic").mapInPandas(
        _stem_counts, "stem string, pos long, neg long").groupBy("stem").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).where(F.col("pos") + F.col("neg") >= 4)
    counts = materialize(counts, "stem_counts")
    share = (F.col("pos") / (F.col("pos") + F.col("neg"))).cast("double")
    rest = F.greatest(1 - share, F.lit(1e-12))
    # Evidence against the stem being unrelated to the label.  With a bound that
    # grows with the number of stems tried, luck adds one to the lexicon in
    # about one of five cases, for few labels and for many.
    bound = math.log(max(1, counts.count())) + 1.5
    evidence = (F.col("pos") + F.col("neg")) * (
        share * F.log(share / base) + (1 - share) * F.log(rest / (1 - base)))
    found = counts.where((F.col("pos") > 0) & (share >= 0.9)).where(evidence > bound).orderBy(
        F.desc("pos"), "stem").limit(MAX_LEARNED_STEMS).collect()
    learned = {r.stem: (r.pos + 0.5) / (r.pos + r.neg + 1.0) for r in found}
    return {s: w for s, w in learned.items()  # a shorter stem covers its longer ones
            if not any(s[:k] in learned for k in range(4, len(s)))}


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn insult stems and the score's curve from labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic``; null labels are ignored, and a
    document labelled both ways counts as toxic.  Near copies count once.
    Without usable labels the built-in lexicon and curve stand alone.
    """
    spark = documents.sparkSession
    ship_library(spark)
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS)
    fingerprint = F.pandas_udf(_fingerprint, "long")
    train = materialize(
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .withColumn("fingerprint", fingerprint("text")), "toxicity_training")
    train = train.dropDuplicates(["fingerprint", "toxic"])
    stems = _telling_stems(train)
    rows = clause_features(train, stems).select("most", "total", "toxic").collect()
    if not rows:
        return ToxicityModel(stems, (-2.5, 2.0, 1.0))
    most, total, toxic = map(np.array, zip(*rows, strict=True))
    return ToxicityModel(stems, _fit_curve(_features(most, total), toxic.astype(float)))


def clause_features(df: DataFrame, stems: dict[str, float], text_col: str = "text") -> DataFrame:
    """Add ``most`` (the heaviest clause) and ``total`` (all clauses) to a table of texts."""
    @F.pandas_udf("most double, total double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = ClauseScorer(stems)
        for texts in batches:
            yield pd.DataFrame([scorer.score(t) for t in texts], columns=["most", "total"])

    with_clauses = df.withColumn("_clauses", scored(F.col(text_col)))
    return with_clauses.withColumns(
        {"most": F.col("_clauses.most"), "total": F.col("_clauses.total")}).drop("_clauses")


def toxicity_score(model: ToxicityModel, most, total):
    """The score column, from 0 to 1, for the two clause feature columns."""
    a, b, c = model.curve
    return F.lit(1.0) / (1.0 + F.exp(-(a + b * F.least(most, F.lit(3.0)) + c * F.log1p(total))))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; null and empty texts get the score of a clean text.

    An existing column of that name is replaced; all other columns and repeated
    rows stay as they are.
    """
    ship_library(documents.sparkSession)
    text = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    scored = clause_features(text, model.stems)
    return scored.select("row.*", toxicity_score(model, F.col("most"), F.col("total")).alias("_toxicity")).drop(
        "toxicity").withColumnRenamed("_toxicity", "toxicity")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out fifth.

    One row per document: id, whether it was held out, the score and the
    decision at 0.5.
    """
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(documents.select("doc_id", "text"), fit_toxicity(documents, labels))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

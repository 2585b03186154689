"""Token counts under a unigram vocabulary, with scores shared between words.

Counting tokens needs each word's best segmentation, but not the tokens
themselves.  The distinct words of a batch, in order, are a walk through their
trie: a word keeps the forward scores of the beginning it shares with the word
before it and adds only its own characters.  The count at each word's end is
stored and serves every occurrence.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import ship_library

# Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
# Words whose counts a Python worker remembers; bounds its memory only.
REMEMBERED = 500_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with their log probabilities.

    A model that stores merge ranks instead of probabilities gets them by
    Zipf's law: the piece of rank r is as likely as 1 / (r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size())
             if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in usual}
    if all(s == int(s) for s in scores.values()):
        total = math.log(sum(1 / (r + 1) for r in range(len(scores))))
        scores = {p: -math.log(1 - s) - total for p, s in scores.items()}
    return scores


class Counter:
    """Counts the tokens of words; remembers a bounded number of them."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.known: dict[str, int] = {}

    def learn(self, words: list[str]) -> None:
        """Store the token count of each word, sharing the scores of common beginnings."""
        pieces, longest = self.pieces, self.longest
        before = ""
        best, tokens = [0.0], [0]  # best score and its number of tokens after each character
        for word in sorted(words):
            text = WORD_START + word
            shared = len(os.path.commonprefix((before, text)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                # An unknown character stands for its bytes.
                size = len(text[end - 1].encode())
                score, count = best[end - 1] + self.unknown * size, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    own = pieces.get(text[start:end])
                    if own is not None and best[start] + own > score:
                        score, count = best[start] + own, tokens[start] + 1
                best.append(score)
                tokens.append(count)
            self.known[word] = tokens[-1]
            before = text

    def count(self, texts: pd.Series) -> pd.Series:
        """Tokens of each text; 0 for a null or empty one."""
        split = [t.split() if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.learn(list({w for words in split for w in words}.difference(self.known)))
        return pd.Series([sum(map(self.known.__getitem__, words)) for words in split], dtype="int64")


def default_model_path() -> str:
    """The 32k piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(documents: DataFrame, text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` to every row; null and empty texts have none.  An existing column of that name is replaced.

    The vocabulary is read once and broadcast; its size is that of the model
    file and does not grow with the texts.
    """
    spark = documents.sparkSession
    ship_library(spark)
    pieces = spark.sparkContext.broadcast(read_pieces(model_path or default_model_path()))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(pieces.value)
        for texts in batches:
            yield counter.count(texts)

    return documents.withColumn("n_tokens", counted(text_col))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, to plan training runs without encoding anything."""
    return count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "n_tokens")

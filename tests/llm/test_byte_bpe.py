import os

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from reelhouse.llm import byte_bpe

# Odd texts, made up for the test.
TEXTS = [None, "", " ", "a", "it's  12 o'clock,,  ok\n\n x", "\x1c a \x1cb", "Grüße 🙂🙂 ​", " " * 3000, "ab" * 2000,
         "<|endoftext|>", " lead and trail ", "unheard-of zxqvj words"]


def _reference():
    tokens = byte_bpe.read_vocabulary(None, byte_bpe.default_vocabulary_path())
    return tokens, tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                     mergeable_ranks={t: i for i, t in enumerate(tokens)})


def test_hash_finds_every_entry_and_nothing_else():
    tokens, _ = _reference()
    vocabulary = byte_bpe.Vocabulary(tokens)
    assert (vocabulary.ranks(tokens) == np.arange(len(tokens))).all()
    assert sorted(vocabulary.slots.tolist()) == list(range(len(tokens)))
    assert (vocabulary.ranks([b"no such entry", b""]) == -1).all()


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, texts):
    _, reference = _reference()
    rows = [(i, t) for i, t in enumerate(TEXTS + TEXTS[:3])]
    table = byte_bpe.tokenize(texts(rows).withColumn("token_ids", F.lit("clash")))
    out = table.select("doc_id", "n_tokens", "token_ids", byte_bpe.decoded(spark, "token_ids").alias("back")).collect()
    assert len(out) == len(rows)
    for r in out:
        text = rows[r.doc_id][1] or ""
        ids = np.frombuffer(bytes(r.token_ids), "<u4").tolist()
        assert ids == reference.encode_ordinary(text) and r.n_tokens == len(ids)
        assert bytes(r.back).decode() == text


def test_empty_table(texts):
    assert byte_bpe.tokenize(texts([])).count() == 0


def test_documents_round_trip(spark, data_root):
    tables = os.path.join(data_root, "odd")
    out = byte_bpe.encode_and_decode_documents(spark, tables).join(
        spark.read.parquet(tables + "/documents.parquet"), "doc_id")
    assert out.where(F.col("decoded_sha256") != F.sha2(F.coalesce("text", F.lit("")), 256)).count() == 0

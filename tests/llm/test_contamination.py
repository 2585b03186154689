import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import contamination
from reelhouse.llm.contamination import Benchmark, _search, common_length, find_leaks, without_leaks


def test_common_length():
    assert common_length([1, 2, 3, 4], [9, 1, 3, 9, 4]) == 3
    assert common_length([], [1]) == 0 == common_length([1], [])


def test_finds_copies_and_paraphrases_only(spark, texts, words):
    item, other = words(30, 1), words(40, 2)
    paraphrase = item.split()
    for at in (3, 9, 15, 21):
        paraphrase[at] = "replaced"
    rows = [(1, words(90, 3) + "\n" + item.upper() + ". " + words(30, 4)), (2, " ".join(paraphrase)),
            (3, words(300, 5)), (4, None), (5, ""), (6, " ".join(item.split()[:8]) + words(100, 6)), (7, other), (7, other)]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(texts(rows), benchmark).collect()}
    assert found == {(1, 1), (2, 1), (7, 2)}
    assert sorted(r.doc_id for r in without_leaks(texts(rows), benchmark).collect()) == [3, 4, 5, 6]
    assert find_leaks(texts([]), benchmark).count() == 0 == find_leaks(texts(rows), benchmark.limit(0)).count()


def test_finds_a_short_item_whose_words_have_no_latent_place():
    item = ["common", *(f"rare{i}" for i in range(14))]
    benchmark = Benchmark([1, 2], [item, ["often"] * 15], {w: i for i, w in enumerate([*item, "often"])}, np.ones(17))
    benchmark.latent = np.zeros((16, 2))
    benchmark.latent[0, 0] = benchmark.latent[15, 1] = 1
    text = " ".join(["often"] * 43 + item + ["often"] * 50)
    found = pd.concat(_search(benchmark)([pd.DataFrame({"row": [7], "words": [benchmark.numbers(text).tobytes()]})]))
    assert found[["item_id", "cosine"]].values.tolist() == [[1, pytest.approx(1)], [2, pytest.approx(1)]]


def test_latent_space_is_fitted_on_every_document_that_may_hold_an_item(spark, words, monkeypatch):
    item, fitted = words(30, 1), []
    fit = contamination._latent_words
    monkeypatch.setattr(contamination, "_latent_words", lambda texts, block: fitted.append(texts.count()) or fit(texts, block))
    documents = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit(item + " "), "id").alias("text"))
    found = find_leaks(documents, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert fitted == [6000] and found.count() == 6000

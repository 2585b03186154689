from collections import Counter

from reelhouse.llm import repeated_text
from reelhouse.llm.repeated_text import as_text


def _expected(rows, size):
    """Brute force: what is left of each text."""
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[p:p + size] for _, d in data for p in range(len(d) - size + 1))
    out = []
    for i, d in data:
        covered = set()
        for p in range(len(d) - size + 1):
            if seen[d[p:p + size]] > 1:
                covered.update(range(p, p + size))
        out.append((i, bytes(b for p, b in enumerate(d) if p not in covered)))
    return sorted(out)


def _left(documents, size):
    return sorted((r.doc_id, bytes(r.kept)) for r in repeated_text.without_repeats(documents, size).collect())


def test_removes_exactly_what_brute_force_does(texts, words):
    passage = words(60, 1)
    rows = [
        (1, words(80, 2) + passage + words(50, 3)), (2, words(20, 4) + " é" + passage), (3, passage[:199]),
        (4, passage[3:203]), (5, None), (6, ""), (7, "ab" * 300), (8, "x" * 700), (9, words(30, 9)), (9, words(30, 9)),
        (10, words(40, 10) + words(40, 10)), (11, "line of text\n" * 40), (12, "short"), (13, "short"),
        *((20 + n, (words(40, n)[:n - 1] + "\n") * 20) for n in (168, 169, 170)),
    ]
    assert _left(texts(rows), 200) == _expected(rows, 200)


def test_frequent_triggers_are_counted_across_tasks(texts, words, monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARED_TRIGGER_ROWS", 3)
    passage = words(50, 1)
    rows = [(i, words(15, i + 10) + passage + words(15, i + 50)) for i in range(12)]
    assert _left(texts(rows), 200) == _expected(rows, 200)


def test_empty_table_and_missing_ids(texts, words):
    assert _left(texts([]), 200) == []
    rows = [(None, words(60, 1)), (1, words(60, 1))]
    assert [len(k) for _, k in ((r.doc_id, r.kept) for r in repeated_text.without_repeats(texts(rows)).collect())] == [0, 0]


def test_characters_cut_in_half_are_left_out(spark):
    text = "aé€😀\n\x00ÿ".encode()  # made up: characters of one to four bytes, cut at every place
    kept = [text[:i] + text[j:] for i in range(len(text) + 1) for j in range(i, len(text) + 1)] + [b"\xed\xa0\x80x\xc0\xafy\xf5"]
    found = spark.createDataFrame([(bytearray(k),) for k in kept], "kept binary").select("kept", as_text("kept").alias("text"))
    assert "Python" not in found._jdf.queryExecution().toString()
    assert all(r["text"] == bytes(r["kept"]).decode("utf-8", "ignore") for r in found.collect())

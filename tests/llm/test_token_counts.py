import pandas as pd

from reelhouse.llm.token_counts import Counter, count_tokens, default_model_path, read_pieces


def _alone(word, counter):
    """Best segmentation of one word by itself."""
    text, best = "▁" + word, [(0.0, 0)]
    for end in range(1, len(text) + 1):
        size = len(text[end - 1].encode())
        choices = [(best[end - 1][0] + counter.unknown * size, best[end - 1][1] + size)]
        choices += [(best[a][0] + counter.pieces[text[a:end]], best[a][1] + 1)
                    for a in range(end) if text[a:end] in counter.pieces]
        best.append(max(choices, key=lambda c: c[0]))
    return best[-1][1]


def test_shared_scores_equal_single_words():
    counter = Counter(read_pieces(default_model_path()))
    texts = ["the theatre, then thermal themes", "Grüße 🙂", "unheard unhearing un", None, "", "x" * 500]
    assert counter.count(pd.Series(texts)).tolist() == [
        sum(_alone(w, counter) for w in (t or "").split()) for t in texts]


def test_every_row_is_counted(texts):
    rows = [(1, None), (1, "a b"), (1, "a b"), (2, " ")]
    assert sorted(r.n_tokens for r in count_tokens(texts(rows)).collect()) == [0, 0, 2, 2]
    assert count_tokens(texts([])).count() == 0

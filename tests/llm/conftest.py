import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Build a documents table from (doc_id, text) pairs, with the usual further columns."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, None, "made up", len(t) if t else None) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long")
    return build


@pytest.fixture(scope="session")
def words():
    """Text of made-up words, the same for the same seed."""
    import random

    def build(n, seed, inventory=4000):
        pick = random.Random(seed)
        return " ".join(f"w{pick.randrange(inventory):x}q" for _ in range(n))
    return build

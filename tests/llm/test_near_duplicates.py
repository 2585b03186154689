import re

from reelhouse.llm import near_duplicates


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    """Brute force over all pairs."""
    sets = {i: _set(t) for i, t in rows}
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return sorted((i, len(sets[i]), part[i]) for i in sets)


def test_groups_equal_brute_force(texts, words):
    rows, base = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "one two three"), (7, "É a b c d"), (8, "é a b c d")], words(200, 1).split()
    for k in range(30):  # near copies with a growing number of changed words
        copy = list(base)
        for j in range(k // 3):
            copy[(j * 37 + k) % 200] = f"changed{k}x{j}"
        rows.append((100 + k, " ".join(copy)))
    rows += [(200 + k, words(120, 50 + k)) for k in range(10)] + [(300, rows[-1][1]), (301, rows[-1][1])]
    found = near_duplicates.near_duplicate_components(texts(rows)).collect()
    assert sorted(map(tuple, found)) == _expected(rows)


def test_large_bands_are_compared_in_blocks(texts, words, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = words(100, 1).split()
    rows = [(k, " ".join(base[:k] + [f"new{k}", f"other{k}"] + base[k + 2:])) for k in range(0, 90, 4)]
    found = near_duplicates.near_duplicate_components(texts(rows)).collect()
    assert sorted(map(tuple, found)) == _expected(rows)


def test_empty_table(texts):
    assert near_duplicates.near_duplicate_components(texts([])).count() == 0


def test_documents_without_an_id_are_kept_unless_they_are_copies(texts, words):
    copied, lone, clean = words(50, 1), words(50, 2), words(50, 3)
    rows = [(None, copied), (5, copied), (4, copied), (None, lone), (None, lone + " end"), (None, None), (7, clean)]
    kept = near_duplicates.without_near_duplicates(texts(rows)).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:99]) for r in kept) == sorted(
        [(4, copied[:99]), (0, lone[:99]), (0, ""), (7, clean[:99])])
    found = near_duplicates.near_duplicate_components(texts(rows[:3])).collect()
    assert {r.component_id for r in found} == {4}

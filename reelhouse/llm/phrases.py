"""Content-defined phrases of byte strings, for finding repeated strings of a fixed length.

A rolling hash over short strings triggers the phrases: every position takes
the least hash within the ``size`` bytes that start there, and a phrase is a
maximal run of positions that take the same one.  What a position takes
depends on those bytes alone, so equal strings of ``size`` bytes always lie in
phrases with equal triggers, wherever they occur.  A phrase is short (about
half of ``size`` positions on average), also where the text has no natural
breaks.
"""

from __future__ import annotations

import numpy as np

# Bytes under the trigger hash.
TRIGGER_BYTES = 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(31)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings whose two halves have the given hashes."""
    h = left * _A
    h += right
    h ^= h >> _SHIFT
    h *= _B
    return h


def string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the 64-bit hashes of all strings of that many bytes, by position.

    Hashes of 1, 2, 4, ... bytes are joined pairwise; other lengths are put
    together from those, so the cost per byte grows with the logarithm of the
    length.
    """
    powers = [_BYTE_VALUES[data]]
    while 2 << (len(powers) - 1) <= max(lengths):
        half = 1 << (len(powers) - 1)
        powers.append(_joined(powers[-1][:-half], powers[-1][half:]))
    out = []
    for length in lengths:
        n, at, hashes = len(data) - length + 1, 0, None
        for bit in reversed(range(length.bit_length())):
            if length >> bit & 1:
                part = powers[bit][at:at + n]
                hashes = part if hashes is None else _joined(hashes, part)
                at += 1 << bit
        out.append(hashes)
    return out


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    size, least = 1, values
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - size:width - size + n])


def phrases(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Phrases of several texts laid end to end.

    ``ends`` holds each text's end.  Returns, per phrase, its text's number,
    its first position in ``data``, how many positions it has, its trigger, a
    hash of its content, and whether the trigger occurs in it more than once
    (only then can a string of ``size`` bytes start twice in one phrase).
    Texts shorter than ``size`` have no phrases.
    """
    if len(data) < size:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool)
    width = min(TRIGGER_BYTES, size)
    trigger, whole = string_hashes(data, (width, size))
    least = window_minimum(trigger, size - width + 1)
    text = np.repeat(np.arange(len(ends)), np.diff(np.concatenate(([0], ends))))[:len(least)]
    inside = ends[text] - size >= np.arange(len(least))
    new = np.empty(len(least), bool)
    new[0] = True
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(least)))
    content = np.add.reduceat(whole, first) * _A + count.astype(np.uint64)
    # A position whose hash is the least of some window around it is a trigger.
    reach = size - width
    around = ~window_minimum(np.pad(~least, reach, constant_values=~np.uint64(0)), reach + 1)
    triggers = np.flatnonzero(trigger == around)
    # Equal triggers belong to one phrase as long as no string between them misses both.
    twice = triggers[1:][(np.diff(triggers) <= reach + 1) & (trigger[triggers[1:]] == trigger[triggers[:-1]])]
    inner = np.zeros(len(first), bool)
    begins = np.concatenate(([0], ends))[np.searchsorted(ends, twice, side="right")]
    both = np.minimum(np.maximum(twice - reach, begins), len(least) - 1)  # first string after the one trigger that holds the other
    inner[np.searchsorted(first, both, side="right") - 1] = True
    kept = inside[first]
    return text[first][kept], first[kept], count[kept], least[first][kept], content[kept], inner[kept]

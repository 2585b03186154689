"""Best columns of a sparse grid of scores, by a K2-treap.

Rows are terms, columns are documents, and a cell holds what the term adds to
the document's score.  The grid is halved both ways again and again; of every
quarter only the occupied ones are stored, each with the largest value inside
and the place of its own quarters (a bitmap and a rank, as in a K2-tree).

A search goes down the paths of all its rows together.  What a range of
columns can score at most is the sum of its rows' largest values there, so
the most promising ranges are opened first and the others never.
"""

from __future__ import annotations

import numpy as np

# Ranges opened at once are limited so that they and the rows of the search stay below this product.
OPENED = 1 << 15

_BITS = np.array([[m >> q & 1 for q in range(4)] for m in range(16)])
# Place of a quarter among the occupied ones, by bitmap; -1 if it is empty.
_RANK = np.where(_BITS == 1, np.cumsum(_BITS, axis=1) - 1, -1)


def _interleaved(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    code = np.zeros(len(rows), np.int64)
    for bit in range(height):
        code |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
    return code


class ScoreGrid:
    """A grid built from the row, column and positive value of its occupied cells, each named once."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        code = _interleaved(rows.astype(np.int64), columns.astype(np.int64), self.height)
        order = np.argsort(code)
        code, most = code[order], values[order].astype(np.int64)
        levels = [(most, np.zeros(len(most), np.int64), np.zeros(len(most), np.int64))]
        for _ in range(self.height):
            parent = code >> 2
            first = np.flatnonzero(np.diff(parent, prepend=-1))
            bitmap = np.bitwise_or.reduceat(1 << (code & 3), first) if len(first) else first
            most = np.maximum.reduceat(most, first) if len(first) else most
            levels.append((most, bitmap, first))
            code = parent[first]
        levels.reverse()
        starts = np.cumsum([0] + [len(m) for m, _, _ in levels])
        # One empty cell at the end stands for all quarters that are not stored.
        self.most = np.concatenate([m for m, _, _ in levels] + [[0]])
        self.bitmap = np.concatenate([b for _, b, _ in levels] + [[0]])
        self.first = np.concatenate([f + s for (_, _, f), s in zip(levels, starts[1:], strict=True)] + [[0]])
        self.empty = len(self.most) - 1

    def _quarters(self, cells: np.ndarray, lower: np.ndarray, right: int) -> np.ndarray:
        at = _RANK[self.bitmap[cells], 2 * lower + right]
        return np.where(at < 0, self.empty, self.first[cells] + at)

    def best(self, rows: np.ndarray, times: np.ndarray, k: int, ids: np.ndarray,
             best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best columns as (score, id), after merging those of earlier grids in ``best``.

        A column scores the sum of its values in ``rows``, each multiplied by
        ``times``.  ``ids`` name the columns and ascend; equal scores are
        ordered by ascending id.  Columns without a score never appear.
        """
        if self.empty == 0 or not len(rows):
            return best
        width = max(1, OPENED // len(rows))
        level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cells = np.zeros((1, len(rows)), np.int64)
        bound = self.most[cells] @ times
        while len(bound):
            chosen = np.argsort(-bound, kind="stable")[:width]
            rest = np.ones(len(bound), bool)
            rest[chosen] = False
            # Rows of a cell are told apart by the next bit of their number.
            lower = rows[None, :] >> (self.height - 1 - level[chosen])[:, None] & 1
            halves = [self._quarters(cells[chosen], lower, right) for right in (0, 1)]
            new_cells = np.concatenate(halves)
            new_level = np.tile(level[chosen] + 1, 2)
            new_column = np.concatenate([2 * column[chosen], 2 * column[chosen] + 1])
            new_bound = self.most[new_cells] @ times
            done = (new_level == self.height) & (new_bound > 0)
            if done.any():
                found = zip(new_bound[done].tolist(), ids[new_column[done]].tolist(), strict=True)
                best = sorted([*best, *found], key=lambda b: (-b[0], b[1]))[:k]
            open_ = (new_level < self.height) & (new_bound > 0)
            level = np.concatenate([level[rest], new_level[open_]])
            column = np.concatenate([column[rest], new_column[open_]])
            cells = np.concatenate([cells[rest], new_cells[open_]])
            bound = np.concatenate([bound[rest], new_bound[open_]])
            if len(best) == k:
                score, last = best[-1]
                lowest = ids[column << (self.height - level)]  # an occupied range starts inside the table
                hope = (bound > score) | (bound == score) & (lowest < last)
                level, column, cells, bound = level[hope], column[hope], cells[hope], bound[hope]
        return best

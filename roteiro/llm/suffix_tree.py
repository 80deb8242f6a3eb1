"""Suffix trees of sequences, and the longest common extension of any two places in constant time.

Ukkonen's algorithm builds the tree letter by letter. A tour of the finished tree visits the
suffixes in order; the node where the tour turns from one suffix to the next is their lowest
common ancestor, and its depth is the prefix that they share. The ancestor of any two suffixes is
the shallowest turn between them, which a table of minima over powers of two gives at once.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SuffixTree:
    """The suffix tree of ``letters``, whole numbers from 1 on; about 500 bytes a letter while it is built."""

    def __init__(self, letters: np.ndarray) -> None:
        self.size = len(letters)
        self.width = int(letters.max(initial=0)) + 1
        self._build([*letters.tolist(), 0])  # 0 ends the sequence and is found nowhere else
        self.rank, turns = self._tour()
        self.minima = [turns]
        while 2 << len(self.minima) - 1 <= len(turns):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def _build(self, text: list[int]) -> None:
        width, end_of_text = self.width, len(text)
        starts, ends, links, edges = [0], [0], [0], {}
        node = length = waiting = 0
        edge = 0  # where in the text the edge that is being followed begins
        for at, letter in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(starts)
                    starts.append(at)
                    ends.append(end_of_text)
                    links.append(0)
                    inner = node
                else:
                    start = starts[below]
                    span = ends[below] - start
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[start + length] == letter:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    inner = edges[key] = len(starts)
                    edges[inner * width + text[start + length]] = below
                    edges[inner * width + letter] = inner + 1
                    starts += [start, at]
                    ends += [start + length, end_of_text]
                    links += [0, 0]
                    starts[below] = start + length
                if unlinked:
                    links[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self.spans = np.array(ends) - np.array(starts)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self.parents, self.letters = keys // width, keys % width
        self.children = np.fromiter(edges.values(), np.int64, len(edges))

    def _tour(self) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's rank, and the depth of every turn."""
        sort = np.lexsort((-self.letters, self.parents))  # the last child goes on the stack first
        above, children = self.parents[sort], self.children[sort]
        begins = np.searchsorted(above, np.arange(len(self.spans) + 1)).tolist()
        first = np.concatenate([above[1:] != above[:-1], [True]]).tolist()
        spans, above, children = self.spans[children].tolist(), above.tolist(), children.tolist()
        depths, suffixes, turns = [0] * len(self.spans), [], []
        todo = list(range(begins[0], begins[1]))
        while todo:
            at = todo.pop()
            depth = depths[above[at]]
            if not first[at]:
                turns.append(depth)
            child = children[at]
            begin, end = begins[child], begins[child + 1]
            if begin == end:
                suffixes.append(depth + spans[at])
            else:
                depths[child] = depth + spans[at]
                todo.extend(range(begin, end))
        rank = np.empty(self.size + 1, np.int64)
        rank[self.size + 1 - np.array(suffixes)] = np.arange(self.size + 1)
        return rank, np.array(turns, np.int32)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters agree from each place ``a`` and from the other place ``b`` on."""
        ranks = self.rank[a], self.rank[b]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(low), np.int64)
        for one in np.unique(level):
            of = level == one
            minima = self.minima[one]
            out[of] = np.minimum(minima[low[of]], minima[high[of] - (1 << one)])
        return out

    def lyndon_lengths(self, reverse: bool) -> np.ndarray:
        """The longest Lyndon word from each place on: it ends before the next smaller suffix.

        With ``reverse``, letters compare the other way round, the end of the sequence included.
        """
        rank = (self.size - self.rank if reverse else self.rank).tolist()
        rank[-1] = -1
        following, stack = [0] * self.size, [self.size]
        for at in range(self.size - 1, -1, -1):
            mine = rank[at]
            while rank[stack[-1]] > mine:
                stack.pop()
            following[at] = stack[-1]
            stack.append(at)
        return np.array(following, np.int64) - np.arange(self.size)

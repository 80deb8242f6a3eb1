"""Stretches of words that repeat over and over, found in whole texts and cut to one period.

Every run of a sequence has a Lyndon word as its root: the longest one from some place on, with
letters compared one way or the other. So each place proposes two roots, and how far a root's
period holds to both sides is the longest common extension of two places, which suffix trees of
the text and of its reversal give in constant time.

A long enough run consists of words whose next three follow them again one period away. Only
stretches of such words get suffix trees, and prose has few.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roteiro.llm.suffix_tree import SuffixTree
from roteiro.llm.words import WordHashes, grams, slices, texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: A run of 6 words and 4 periods holds each of its runs of 4 words twice, the shortest runs too.
GRAM = 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def recurring_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """The stretches (start, end) in which every ``GRAM`` neighbouring words soon stand there again, or just did.

    Soon is within one period, so within a ``LEAST_PERIODS``-th of the stretch. Leaving words out
    shortens stretches, which may leave out more.
    """
    found = grams(words, GRAM)
    if not len(found):
        return []
    order = np.argsort(found, kind="stable")
    same = found[order[1:]] == found[order[:-1]]
    gap = np.where(same, np.diff(order), len(words))
    nearest = np.empty(len(found), np.int64)
    nearest[order] = np.minimum(np.r_[gap, len(words)], np.r_[len(words), gap])
    kept = nearest * LEAST_PERIODS <= len(words)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]])))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + GRAM - 1
        room = np.zeros(len(found), np.int64)
        room[kept] = np.repeat(lengths, lengths - GRAM + 1)
        fewer = kept & (nearest * LEAST_PERIODS <= room) & (room >= LEAST_WORDS)
        if (fewer == kept).all():
            return list(zip(starts.tolist(), (starts + lengths).tolist()))
        kept = fewer


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs of one sequence, by start, then period."""
    out = [np.zeros((0, 3), np.int64)]
    for begin, end in recurring_stretches(words):
        found = _runs(np.unique(words[begin:end], return_inverse=True)[1] + 1)
        out.append(found + [begin, 0, 0])
    found = np.concatenate(out)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs(letters: np.ndarray) -> np.ndarray:
    size = len(letters)
    onwards, backwards = SuffixTree(letters), SuffixTree(letters[::-1])
    place = np.tile(np.arange(size), 2)
    period = np.concatenate([onwards.lyndon_lengths(reverse) for reverse in (False, True)])
    possible = LEAST_PERIODS * period <= size
    place, period = place[possible], period[possible]
    after = onwards.extension(place, place + period)
    before = backwards.extension(size - place, size - place - period)
    runs = np.stack([place - before, before + period + after, period], axis=1)
    runs = np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])], axis=0)
    # At the end of the text, multiples of a period are proposed too; the smallest comes first.
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def _repeated(size: int, runs: np.ndarray) -> np.ndarray:
    """Which words stand in a run after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: each text's runs, and its words without repeated periods."""
    known, kind = WordHashes(), pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in slices(batches):
        runs, left = [], []
        for text in texts(batch):
            words = (text or b"").split()
            found = periodic_runs(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            if len(found):
                words = [words[i] for i in np.flatnonzero(~_repeated(len(words), found))]
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
            left.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(left, pa.binary()).cast(pa.string())],
                                         ["doc_id", "runs", "collapsed"])


def without_repeated_periods(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and what is left when each keeps only its first period.

    Words are what stands between blanks, tabs and line breaks, numbered from 0. A run is a
    stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` times its smallest period in
    which words one period apart are equal, and which no neighbouring word continues. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per row: ``doc_id``,
    ``runs`` (start, length, period; sorted by start, then period) and ``collapsed``, the words
    left, joined by single blanks.

    Null texts and texts without words have no runs and collapse to an empty text. Repeated rows
    are treated each. A text stays whole in one task, which takes about 1 KB for each word that
    stands in a recurring stretch.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_collapsed, f"doc_id {kind}, runs {RUNS}, collapsed string")


def described_runs(docs: DataFrame) -> DataFrame:
    """Number, longest run and digests of the runs of every text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of how many periods it
    has) are those of the longest run, the first of several, or null without any.
    ``runs_sha256`` digests one line ``start,length,period`` a run, and ``collapsed_sha256`` the
    text that is left.
    """
    best = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return without_repeated_periods(docs).select("*", best.alias("best")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("best.start").alias("start"),
        (-F.col("best.shorter")).alias("length"), F.col("best.period").alias("period"),
        F.expr("-1000 * best.shorter div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

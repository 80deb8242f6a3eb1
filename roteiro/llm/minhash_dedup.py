"""Groups of near-duplicate texts: MinHash signatures propose, whole sets of word pairs decide.

The smallest value that a random hash gives any member of a set is the same for two sets as often
as they are alike. A signature holds the minima of ``BANDS * ROWS`` universal hashes, and sets that
agree in all rows of some band become partners: three in a million pairs that are 80 % alike never
do. Partners whose signatures are unlike are parted again, the others form groups. Within a group,
signatures are compared in blocks, and what they let pass is confirmed on the full sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro.llm.stars import star_components
from roteiro.llm.words import BLANK_SEPARATED, WordHashes, grams, lists, slices, texts
from roteiro.session import stored
from roteiro.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 2
PERCENT = 80
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
#: Partners agree in this share of their signatures at least. Texts that only use the same language agree in less.
PARTNERS = 0.25
#: How far, in shares of the signature, an estimate may fall short of the similarity: six standard deviations.
SLACK = 0.2
SIDE = 512
SIDE_SHINGLES = 400_000
BLOCK = 256


def shingles(known: WordHashes, text: bytes | None) -> np.ndarray:
    """The distinct word pairs of a text as sorted hashes; a single word is its own shingle."""
    words = known.of(text, BLANK_SEPARATED)
    return np.unique(grams(words, min(GRAM, len(words)))) if len(words) else words


def set_id(found: np.ndarray) -> int:
    """One 64-bit number for a set of shingles."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


class Signatures:
    """``HASHES`` universal hashes ``(a * x + b) mod 2^64`` with odd ``a``, of which the high halves are compared."""

    def __init__(self) -> None:
        drawn = np.random.default_rng(2).integers(0, 1 << 64, (2, HASHES, 1), np.uint64)
        self.factors, self.terms = drawn[0] | np.uint64(1), drawn[1]

    def of(self, found: np.ndarray) -> np.ndarray:
        """The minima of all hashes over a set that is not empty."""
        least = np.full(HASHES, (1 << 64) - 1, np.uint64)
        for at in range(0, len(found), BLOCK):
            hashed = found[at:at + BLOCK] * self.factors
            hashed += self.terms
            np.minimum(least, hashed.min(axis=1), out=least)
        return least >> np.uint64(32)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: size and id of each text's set, a hash for each band, and one byte of each minimum."""
    known, signatures = WordHashes(), Signatures()
    for batch in slices(batches):
        found = [shingles(known, text) for text in texts(batch)]
        minima = [signatures.of(one) if len(one) else None for one in found]
        bands = [np.zeros(0, np.uint64) if m is None else grams(m, ROWS)[::ROWS] for m in minima]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(map(set_id, found), pa.int64()), lists(bands, pa.int64()),
             pa.array([None if m is None else m.astype(np.uint8).tobytes() for m in minima], pa.binary())],
            ["doc_id", "n_shingles", "set", "bands", "signature"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the partners whose signatures agree in a share of ``PARTNERS`` at least."""
    for batch in batches:
        if batch.num_rows:
            left, right = [np.frombuffer(b"".join(batch.column(side).to_pylist()), np.uint8).reshape(-1, HASHES) for side in ("left", "right")]
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= PARTNERS))


def _partners(distinct: DataFrame) -> DataFrame:
    """Links between sets that share a band, each to the smallest set there."""
    rows = distinct.select("set", F.posexplode("bands").alias("band", "hash")).select("set", F.xxhash64("band", "hash").alias("bucket"))
    heads = rows.groupBy("bucket").agg(F.min("set").alias("head"), F.max("set").alias("last")).where("head != last").drop("last")
    pairs = rows.join(heads, "bucket").where("set != head").select(F.col("set").alias("a"), F.col("head").alias("b")).distinct()
    signed = distinct.select("set", "signature")
    return pairs.join(signed.withColumnsRenamed({"set": "a", "signature": "left"}), "a").join(
        signed.withColumnsRenamed({"set": "b", "signature": "right"}), "b").mapInArrow(_alike, "a bigint, b bigint")


def links_of(left: list[tuple[int, np.ndarray, np.ndarray]], right: list | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all alike sets of one side, or of two; members are (set, signature, shingles).

    Pairs that agree in most minima come first. A pair that is connected already is not looked at again.
    """
    rows, columns = [np.stack([m[1] for m in side]) for side in (left, right or left)]
    agreed = np.zeros((len(rows), len(columns)), np.int16)
    for one, other in zip(rows.T, columns.T):
        agreed += one[:, None] == other
    near = agreed >= (percent / 100 - SLACK) * HASHES
    a, b = np.nonzero(near if right else np.triu(near, 1))
    order = np.argsort(-agreed[a, b], kind="stable")
    members = left + (right or [])
    label = list(range(len(members)))

    def root(of: int) -> int:
        while label[of] != of:
            label[of] = of = label[label[of]]
        return of

    out = []
    for one, other in zip(a[order].tolist(), (b[order] + (len(left) if right else 0)).tolist()):
        if root(one) == root(other):
            continue
        x, y = members[one][2], members[other][2]
        common = len(x) + len(y) - len(np.union1d(x, y))
        if 100 * common >= percent * (len(x) + len(y) - common):
            label[root(one)] = root(other)
            out.append((members[one][0], members[other][0]))
    return out


def _confirmed(percent: int):
    """Task: the links of every unit, a pair of sides of a group; a unit's rows follow one another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, unit, sides = WordHashes(), None, {}

        def flushed() -> Iterator[pa.RecordBatch]:
            if unit and len(sides) == 1 + (unit[1] != unit[2]):
                found = links_of(*[sides.get(s) for s in unit[1:2]], sides[unit[2]] if unit[1] != unit[2] else None, percent)
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in range(2)], ["a", "b"])

        for batch in slices(batches):
            for row, text in zip(batch.drop_columns(["text"]).to_pylist(), texts(batch)):
                if (row["group"], row["low"], row["high"]) != unit:
                    yield from flushed()
                    unit, sides = (row["group"], row["low"], row["high"]), {}
                found = shingles(known, text)
                members = sides.setdefault(row["side"], [])
                # Rows that repeat the doc_id of this set's text may hold other texts, or the same again.
                if set_id(found) == row["set"] and all(m[0] != row["set"] for m in members[-1:]):
                    members.append((row["set"], np.frombuffer(row["signature"], np.uint8), found))
        yield from flushed()
    return run


def _units(members: DataFrame) -> DataFrame:
    """Each member with the units that it takes part in: pairs (low, high) of its group's sides.

    A side has about ``SIDE`` members or ``SIDE_SHINGLES`` shingles, so that a task holds little at once.
    """
    needed = F.ceil(F.greatest(F.count(F.lit(1)) / SIDE, F.sum("n_shingles") / SIDE_SHINGLES)).cast("bigint")
    placed = members.join(members.groupBy("group").agg(needed.alias("sides")), "group").withColumn(
        "side", F.pmod(F.xxhash64("set"), "sides"))
    return placed.select("*", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other")).select(
        "group", "set", "first_id", "signature", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Which documents are linked, directly or through others, by alike sets of word pairs.

    Words are what stands between blanks, tabs and line breaks, with A-Z lower-cased. Two
    documents link when their sets' intersection is at least ``percent`` % of their union.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id it is linked
    with, itself included) and ``kept`` (whether that is the row's own).

    Texts without words, null included, link with nothing and are kept. Rows that repeat a
    doc_id are compared each by its own text. A null doc_id only names a group without other
    ids, and such rows are kept then. ``percent`` must be at least 80, or links may be missed.
    """
    source = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = stored(source.mapInArrow(
        _described, f"doc_id {kind}, n_shingles bigint, set bigint, bands array<bigint>, signature binary"), "signatures")
    distinct = described.where("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature"))

    groups = star_components(_partners(distinct))
    grouped = groups.unionByName(groups.select(F.col("label").alias("node"), "label").distinct())
    members = stored(distinct.drop("bands").join(grouped.select(F.col("node").alias("set"), F.col("label").alias("group")), "set"), "group-members")
    loaded = source.join(_units(members), F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("doc_id", "first_id")
    ordered = loaded.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "set")
    joined = star_components(ordered.mapInArrow(_confirmed(percent), "a bigint, b bigint"))

    ids = members.select("set", "first_id").join(joined.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "first_id", F.coalesce("label", "set").alias("component"))
    named = ids.join(ids.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("set", "component_id")
    alone = described.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("first_id"))
    firsts = alone.join(named, "set", "left").select("set", F.coalesce("component_id", "first_id").alias("component_id"))
    return described.select("doc_id", "n_shingles", "set").join(firsts, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly the same word pairs in the whole documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

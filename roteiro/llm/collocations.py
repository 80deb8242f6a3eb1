"""Phrases that occur more often than their parts suggest, mined by dynamic itemset counting.

Words are counted while the corpus is written as shards of word hashes. The shards are then
scanned in turn, round after round, and phrases of all lengths are counted at the same time: a
phrase joins in at the first shard after both of its shorter parts, without its last and without
its first word, have reached the threshold, and drops out when it has seen every shard once. So
most long phrases are counted in the same scans as short ones.

Which parts have reached it, and when, is a table of ``SLOTS`` bytes, one for the hash of each
part. Parts that share a byte only make some phrase start earlier than it must. Each phrase still
sees every shard exactly once, so all counts are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roteiro.llm.words import BLANK_SEPARATED, WordHashes, lists, mixed, slices, texts
from roteiro.session import discard, discard_part, stored
from roteiro.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST = 30
LONGEST = 4
SHARDS = 3
TOP = 2000
#: A longer phrase replaces those in it that it makes up this share of, in percent.
CONTAINED = 80
SLOTS = 1 << 22
NEVER = 255
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z and turns every character that ends a piece of text into a full stop.
PIECES = bytes(ord(".") if c in BREAKS else BLANK_SEPARATED[c] for c in range(256))
ROWS = 1024


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: each text as hashes of its words, with 0 where a piece ends; and how often some texts use each word."""
    known, names = WordHashes(), ["words", "lang", "word", "part", "n"]
    kinds = [pa.list_(pa.int64()), pa.string(), pa.string(), pa.int64(), pa.int64()]
    stop = np.uint64(known[b"."])
    for batch in slices(batches, ROWS):
        langs, words, sizes = batch.column("lang").cast(pa.binary()).to_pylist(), [], []
        for text in texts(batch):
            found = (text or b"").translate(PIECES).replace(b".", b" . ").split()
            words += found
            sizes.append(len(found))
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        of_text = np.repeat(np.arange(len(sizes)), sizes)
        part = mixed(hashes + np.array([known[lang] for lang in langs], np.uint64)[of_text] * np.uint64(3))
        part[hashes == stop] = 0
        yield pa.RecordBatch.from_arrays([lists(np.split(part, np.cumsum(sizes)[:-1]), pa.int64()), *(pa.nulls(len(sizes), k) for k in kinds[1:])], names)
        different, first, times = np.unique(part, return_index=True, return_counts=True)
        different, first, times = (c[different != 0] for c in (different, first, times))
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(first), kinds[0]), pa.array([langs[i] for i in of_text[first]], pa.binary()).cast(pa.string()),
             pa.array([words[i] for i in first.tolist()], pa.binary()).cast(pa.string()), pa.array(different.view(np.int64)), pa.array(times)], names)


def _joined(part: np.ndarray) -> np.ndarray:
    """The hash of each phrase from those of its two parts that are one word shorter."""
    return mixed(part[:-1] * np.uint64(0x9E3779B97F4A7C15) + part[1:])


def _marked(marks: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set."""
    return (marks[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _parted(low: np.ndarray, high: np.ndarray, longest: int):
    """Task: the two parts of each phrase that both tables of bits mark, by the low and the high half of its hash.

    What a task has told already is remembered by slot, so it tells a common phrase about once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask, told = np.uint64(64 * len(low) - 1), np.zeros(SLOTS, np.uint64)
        for batch in slices(batches, ROWS):
            part = np.concatenate([np.append(one.values.to_numpy(), 0) for one in batch.column("words")]).view(np.uint64)
            inside = part != 0
            for _ in range(2, longest + 1):
                inside, shorter, part = inside[:-1] & inside[1:], part, _joined(part)
                found = np.flatnonzero(inside)
                found = found[_marked(low, part[found] & mask)]
                found = found[_marked(high, part[found] >> np.uint64(32) & mask)]
                slot = (part[found] & np.uint64(SLOTS - 1)).astype(np.int64)
                new = told[slot] != part[found]
                found = found[new]
                told[slot[new]] = part[found]
                different, first = np.unique(part[found], return_index=True)
                at = found[first]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (different, shorter[at], shorter[at + 1])], ["part", "head", "tail"])
    return run


def _counted(begun: np.ndarray, step: int, shards: int, longest: int):
    """Task: occurrences of the phrases that are counted in this step, added up over some texts."""
    def begins(part: np.ndarray) -> np.ndarray:
        return begun[(part & np.uint64(SLOTS - 1)).astype(np.int64)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            found = [np.append(one.values.to_numpy(), 0) for one in batch.column("words")]
            part = np.concatenate(found).view(np.uint64)
            inside = part != 0
            for size in range(2, longest + 1):
                start = np.maximum(begins(part[:-1]), begins(part[1:]))
                inside = inside[:-1] & inside[1:]
                part = _joined(part)
                counted = np.flatnonzero(inside & (start <= step) & (step < start.astype(np.int64) + shards))
                different, first, times = np.unique(part[counted], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), size, np.int8)), pa.array(different.view(np.int64)),
                     pa.array(start[counted[first]].astype(np.int8)), pa.array(times)], ["size", "part", "start", "n"])
                if not inside.any():
                    break
    return run


def _marks(parts: DataFrame, slots: int = SLOTS, shift: int = 0) -> np.ndarray:
    """A table of ``slots`` bits, with those of all parts set; ``shift`` says where in a hash its slot begins."""
    slot = F.shiftrightunsigned("part", shift).bitwiseAND(F.lit(slots - 1))
    words = parts.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(slots // 64, np.uint64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def _reached(counts: DataFrame, least: int) -> np.ndarray:
    """The slots of all parts that have reached the threshold, as ``SLOTS`` truth values."""
    return np.unpackbits(_marks(counts.where(F.col("n") >= least)).view(np.uint8), bitorder="little").astype(bool)


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """How often each phrase of up to ``longest`` words occurs, if ``least`` times or more, and each language's words.

    Returns ``lang, size, phrase, n`` and ``lang, n``. ``docs`` needs ``lang`` (null: ``und``) and ``text``.
    """
    hashed = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _hashed, "words array<bigint>, lang string, word string, part bigint, n bigint")
    shard = F.when(F.col("words").isNull(), shards).otherwise(F.pmod(F.monotonically_increasing_id(), F.lit(shards))).cast("int")
    # With room for a million different words in each file, a word takes 20 bits or less there, not 64.
    written = stored(hashed.withColumn("shard", shard), "shards", ("shard",), **{"parquet.dictionary.page.size": str(8 << 20)})
    words = stored(written.where(F.col("shard") == shards).groupBy("lang", "word", "part").agg(F.sum("n").alias("n")), "word-counts")
    discard_part(written, "shard", shards)

    begun = np.where(_reached(words, least), 0, NEVER).astype(np.uint8)
    step, last, before, counting, complete = 0, 0, None, None, []
    while step < last + shards:
        new = written.where(F.col("shard") == step % shards).select("words").mapInArrow(
            _counted(begun, step, shards, longest), "size tinyint, part bigint, start tinyint, n bigint")
        rows = new if counting is None else counting.unionByName(new)
        counts = stored(rows.groupBy("size", "part", "start").agg(F.sum("n").alias("n")), "phrase-counts")
        step += 1
        first = _reached(counts.where(F.col("size") < longest), least) & (begun == NEVER)
        if first.any():
            begun[first] = last = step
        seen_all = F.col("start") + shards <= step
        complete.append(stored(counts.where(seen_all & (F.col("n") >= least)).drop("start"), "frequent-phrases"))
        if before is not None:
            discard(before)
        before, counting = counts, counts.where(~seen_all)
    discard(before)

    # Every part of a frequent phrase is frequent too, so phrases are spelt out from shorter ones.
    # Most occur in the first shard; the others are only searched for what is still missing.
    missing, parted = reduce(DataFrame.unionByName, complete), []
    # The tables of bits grow with the phrases, so that few others are taken for one of them.
    for shard in range(shards):
        slots = max(SLOTS, 4 << missing.count().bit_length())
        parts = written.where(F.col("shard") == shard).select("words").mapInArrow(
            _parted(_marks(missing, slots), _marks(missing, slots, 32), longest), "part bigint, head bigint, tail bigint").groupBy("part").agg(
            F.min("head").alias("head"), F.min("tail").alias("tail"))
        searched = stored(missing.join(parts, "part", "left"), "phrase-parts")
        parted.append(searched.where("head IS NOT NULL"))
        missing = searched.where("head IS NULL").drop("head", "tail")
    frequent = reduce(DataFrame.unionByName, parted)
    discard(written, *complete)
    spelt = [words.where(F.col("n") >= least).select("lang", F.lit(1).alias("size"), F.col("word").alias("phrase"), "n", "part")]
    for size in range(2, longest + 1):
        heads = spelt[-1].select("lang", F.col("part").alias("head"), F.col("phrase").alias("first"))
        tails = spelt[-1].select(F.col("part").alias("tail"), F.substring_index("phrase", " ", -1).alias("last"))
        spelt.append(stored(frequent.where(F.col("size") == size).join(heads, "head").join(tails, "tail").select(
            "lang", F.lit(size).alias("size"), F.concat_ws(" ", "first", "last").alias("phrase"), "n", "part"), "phrases"))
    return reduce(DataFrame.unionByName, spelt).drop("part"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _exact(number: Column) -> Column:
    return number.cast("decimal(38,0)")


def score(whole: str, left: str, right: str) -> Column:
    """How much more often two parts stand together than apart, in millionths; products may pass 64 bits."""
    whole, left, right = (f"cast({c} as decimal(19,0))" for c in (whole, left, right))
    return F.expr(f"(cast(2000000 as decimal(7,0)) * {whole}) div ({left} + {right})")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language whose words keep company most.

    Texts have A-Z lower-cased and end a piece at ``.,;:!?`` and line breaks; words stand between
    blanks and tabs, and phrases never leave a piece. A phrase of 2 to ``longest`` words that
    occurs ``a >= least`` times is cut in two where ``2000000 * a / (l + r)`` is smallest, with
    ``l`` and ``r`` the occurrences of its parts; that is its ``score``, rounded down. A phrase is
    left out when some longer one that holds it occurs at least ``CONTAINED`` % as often.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Null texts count as empty, a null language as ``und``, repeated rows
    as often as they stand there; other columns than ``lang`` and ``text`` are ignored.
    """
    counts, totals = phrase_counts(docs, least, longest, shards)
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    parts = counts.where(F.col("size") < longest)

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    split = F.split("phrase", " ")
    halves = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("left"),
                         F.array_join(F.slice(split, F.col("k") + 1, F.col("size")), " ").alias("right"))
    known = halves.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    scored = known.withColumn("score", score("a", "l", "r"))
    best = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("lang", "a", "size", F.split("phrase", " ").alias("words")).select(
        "lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k")).select(
        "lang", "a", "words", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("at")).select(
        "lang", "a", F.array_join(F.slice("words", F.col("at"), F.col("k")), " ").alias("phrase"))
    within = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = best.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * CONTAINED))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of every language of the documents table."""
    return collocations(read_table(spark, tables_dir, "documents"))

"""Secrets in texts: known key formats by pattern, unknown ones by entropy.

Formats are found as leftmost matches that do not overlap. What no format describes is found
among long unbroken strings: a window slides over each, character by character, keeping the
count of every character in it, and the window's Shannon entropy is compared with a limit for
the string's character class. Allow-listed strings, such as checksums that name themselves,
are left out. Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
#: Strings of 24 characters or more that hold both a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{24,}+"
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 24
#: Character class, its alphabet and the least entropy in bits of a window that counts as random.
CLASSES = (
    ("hexadecimal", "0123456789abcdefABCDEF-", 3.0),
    ("alphanumeric", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", 3.8),
    ("base64", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.9),
)
#: UUIDs, subresource checksums, and readable names joined by dashes, underscores or slashes.
ALLOWED = (r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$|^sha(256|384|512)-"
           r"|^/?(?>[A-Za-z]+|[0-9]+)([-_/]++(?>[A-Za-z]+|[0-9]+))++/?$")


def _matches(text: Column, pattern: str) -> Column:
    """Every match as (start, end, found): gaps and matches alternate, so lengths add up to positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["spans"]).otherwise(start["spans"])


def _most_entropy(found: Column, alphabet: str) -> Column:
    """The largest entropy in bits of any window of ``WINDOW`` characters of one string.

    Sliding by one character changes two counts, so the sum of c*log2(c) over the counts is
    carried from window to window instead of being taken anew.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    letters = F.transform(F.split(found, ""), lambda ch: F.instr(F.lit(alphabet), ch))
    empty = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(float("inf")).alias("least"))

    def shifted(counts: Column, letter: Column, by: int) -> Column:
        return F.transform(counts, lambda c, i: F.when(i == letter, c + by).otherwise(c))

    def step(state: Column, move: Column) -> Column:
        came, went = move["came"], move["went"]
        more = F.get(state["counts"], came)
        counts = shifted(state["counts"], came, 1)
        total = state["sum"] + F.get(weight, more + 1) - F.get(weight, more)
        fewer = F.get(counts, went)
        left = F.when(went > 0, total + F.get(weight, fewer - 1) - F.get(weight, fewer)).otherwise(total)
        full = move["full"]
        return F.struct(F.when(went > 0, shifted(counts, went, -1)).otherwise(counts).alias("counts"), left.alias("sum"),
                        F.when(full, F.least(state["least"], left)).otherwise(state["least"]).alias("least"))

    # As a variable of an outer function the letters are computed once, not once a position.
    moves = F.get(F.transform(F.array(letters), lambda known: F.transform(known, lambda ch, i: F.struct(
        ch.alias("came"), F.when(i >= WINDOW, F.get(known, i - WINDOW)).otherwise(0).alias("went"),
        (i >= WINDOW - 1).alias("full")))), F.lit(0))
    return F.lit(math.log2(WINDOW)) - F.aggregate(moves, empty, step)["least"] / WINDOW


def _random(found: Column) -> Column:
    """Whether a candidate string looks random for its character class and is not allow-listed."""
    verdict = F.lit(False)
    for _, alphabet, least in reversed(CLASSES):
        of_class = F.length(F.translate(found, alphabet, "")) == 0
        verdict = F.when(of_class, _most_entropy(found, alphabet) >= least).otherwise(verdict)
    return ~found.rlike(ALLOWED) & verdict


def _labelled(spans: Column, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (columns ``doc_id`` and ``text``; others ignored).

    Returns ``doc_id``; ``n_assign`` (values of 8 characters or more given to a password,
    secret, token or key), ``n_access`` (access key ids) and ``n_hex`` (hexadecimal strings of
    32 characters or more); ``base_sha256``, the digest of those spans; ``spans``, all spans
    as ``kind:start:end`` joined by commas, the entropy method's included; and ``n_entropy``.
    A string that a format already covers in part is not reported again for its entropy.
    A null or empty text has no spans; repeated rows are scanned each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    raw = docs.select("doc_id", _matches(text, ASSIGN).alias("assign"), _matches(text, ACCESS).alias("access"),
                      _matches(text, HEX).alias("hex"), _matches(text, CANDIDATE).alias("entropy"))
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= 8)
    kept = raw.select("doc_id", "entropy", _labelled(long_enough, 0).alias("assign"),
                      _labelled(F.col("access"), 1).alias("access"), _labelled(F.col("hex"), 2).alias("hex"))
    based = kept.select("*", F.concat("assign", "access", "hex").alias("base"))
    new = F.filter("entropy", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                   & _random(s["found"]))
    full = based.withColumn("entropy", _labelled(new, 3))
    return full.select(
        "doc_id", F.size("assign").cast("bigint").alias("n_assign"), F.size("access").cast("bigint").alias("n_access"),
        F.size("hex").cast("bigint").alias("n_hex"), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.concat("base", "entropy")).alias("spans"), F.size("entropy").cast("bigint").alias("n_entropy"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the whole texts of the documents table hold secrets."""
    return find_secrets(read_table(spark, tables_dir, "documents"))

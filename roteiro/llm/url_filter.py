"""Which crawled pages to take, by host rules first and by the link graph where no rule fits.

Pages that a rule allows or blocks seed their hosts with trust or distrust, one unit a page.
Trust follows links (who a trusted host links to), distrust follows them backwards (who links
to a blocked host), each as a personalised PageRank over host-to-host edges. A page without a
rule is blocked when its host holds more distrust than trust.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro.session import shared_dir
from roteiro.sources.tables import read_table

#: (host and path prefix, verdict); a rule holds for its host and all subdomains.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
DAMPING = 0.85
TOLERANCE = 1e-3
STEPS = 5
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def lower_ascii(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#'; empty without one."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to '?' or '#'; empty for a url without '://'."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_column(rules: Sequence[tuple[str, str]], value) -> Column:
    """``value(rule, verdict)`` of the longest rule that fits columns host and path, else null."""
    branches = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, slash, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(slash + path)
        branches.append(F.when(fits, F.lit(value(rule, verdict))))
    return F.coalesce(*branches, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``src``, ``dst`` and ``share``, dst's part of src's links."""
    found = pages.select(host_of(F.col("url")).alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
    named = found.select("src", host_of(F.concat(F.lit("x:"), F.regexp_replace("link", "^(?i:https?:)?", ""))).alias("dst"))
    counted = named.where("src != '' AND dst != '' AND src != dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("src").agg(F.sum("n").alias("total"))
    return counted.join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank from several kinds of seeds at once.

    ``seeds`` (kind, host, mass) restart the walk; ``edges`` (kind, src, dst, share) carry
    it. Steps repeat until a block of steps moves less than ``TOLERANCE`` of the seeds' mass;
    the damping factor makes that certain. Mass at hosts without links leaves the walk.
    """
    shared_dir(seeds.sparkSession)
    restart = seeds.select("kind", "host", ((1 - DAMPING) * F.col("mass")).alias("mass")).checkpoint()
    edges = edges.checkpoint()
    total = restart.agg(F.sum("mass")).first()[0] or 0.0
    scores = restart
    while True:
        before = scores
        for _ in range(STEPS):
            moved = edges.join(scores.withColumnRenamed("host", "src"), ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (DAMPING * F.col("mass") * F.col("share")).alias("mass"))
            scores = restart.unionByName(moved).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        scores = scores.checkpoint()
        change = scores.unionByName(before.withColumn("mass", -F.col("mass"))).groupBy("kind", "host").agg(
            F.abs(F.sum("mass")).alias("change")).agg(F.sum("change")).first()[0] or 0.0
        if change <= TOLERANCE * total:
            return scores


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One verdict per row of ``pages`` (columns ``page_id``, ``url``, ``html``; others ignored).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` (allow or block) and the host's ``trust`` and ``distrust``. A page without a
    host, or whose host no seed reaches, is allowed unless a rule blocks it. Repeated rows
    are judged each and seed their host each; a null ``html`` has no links.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = placed.select("*", _rule_column(rules, lambda rule, _: rule).alias("rule"),
                          _rule_column(rules, lambda _, verdict: verdict).alias("ruling"))
    seeds = ruled.where("ruling IS NOT NULL AND host != ''").groupBy(F.col("ruling").alias("kind"), "host").agg(
        F.count(F.lit(1)).cast("double").alias("mass"))
    links = host_links(pages)
    # Distrust runs from a link's target back to its source, split over all who link there.
    back = links.groupBy("dst").agg(F.sum("share").alias("inward")).join(links, "dst").select(
        F.lit("block").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"),
        (F.col("share") / F.col("inward")).alias("share"))
    edges = links.select(F.lit("allow").alias("kind"), "src", "dst", "share").unionByName(back)
    by_host = spread(seeds, edges).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("mass")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("mass")).otherwise(0.0)).alias("distrust"))
    known = ruled.join(by_host, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_graph = F.when(F.col("distrust") > F.col("trust"), F.lit("block")).otherwise(F.lit("allow"))
    return known.select("page_id", "host", "path", "rule", F.coalesce("ruling", by_graph).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages of the whole pages table to take, and by which rule or score."""
    return judge_pages(read_table(spark, tables_dir, "pages"))

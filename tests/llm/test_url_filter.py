"""Host rules by hand-written cases, the link scores against a plain power iteration."""

from __future__ import annotations

import pytest

from roteiro.llm import url_filter

SCHEMA = "page_id bigint, url string, html string, host string, verdict string"


def link(*urls):
    return "<p>" + "".join(f'<a class="x" href="{u}">y</a>' for u in urls)


def judged(spark, pages):
    rows = [(i, url, html, "clash", None) for i, (url, html) in enumerate(pages)]
    found = url_filter.judge_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    return [tuple(r)[1:] for r in sorted(found, key=lambda r: r.page_id)]


def test_longest_rule_wins(spark):
    cases = {
        "http://WWW.a.Org/x?y": ("www.a.org", "/x", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://b.example.org/es/1#t": ("b.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://badexample.org/en/17": ("badexample.org", "/en/17", "org/", "allow"),
        "https://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "https://c.com?u=http://b.org/": ("c.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judged(spark, [(url, None) for url in cases])
    assert [r[:4] for r in got] == list(cases.values())


def test_trust_and_distrust_follow_links(spark):
    pages = [("http://good.org/a", link("https://friend.net/", "//friend.net/2", "http://other.net/", "/own")),
             ("http://friend.net/q", link("http://other.net")),
             ("http://farm.net/q", link("http://bad.com/de/x")),
             ("http://bad.com/de/x", link("http://other.net/")),
             ("http://farm2.net/q", link("HTTP://farm.net/q"))]
    got = {r[0]: r for r in judged(spark, pages)}
    assert {h: r[3] for h, r in got.items()} == {
        "good.org": "allow", "friend.net": "allow", "farm.net": "block", "bad.com": "block", "farm2.net": "block"}
    base = 1 - url_filter.DAMPING
    assert got["good.org"][4] == pytest.approx(base)
    assert got["friend.net"][4] == pytest.approx(base * url_filter.DAMPING * 2 / 3)
    assert got["farm.net"][5] == pytest.approx(base * url_filter.DAMPING)
    assert got["farm2.net"][5] == pytest.approx(base * url_filter.DAMPING ** 2)


def test_cycles_settle(spark):
    pages = [("http://a.org/", link("http://b.net/")), ("http://b.net/", link("http://a.org/"))]
    got = judged(spark, pages)
    d = url_filter.DAMPING
    assert got[0][4] == pytest.approx((1 - d) / (1 - d * d), rel=0.01)
    assert got[1][4] == pytest.approx((1 - d) * d / (1 - d * d), rel=0.01)


def test_empty_and_odd_tables(spark, odd):
    assert judged(spark, []) == []
    assert url_filter.page_verdicts(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()

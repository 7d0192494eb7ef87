"""URL parts, rules and the learnt verdict."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow.llm import url_filter

CASES = [
    ("http://A.Example.NET/en/x?q=/de/", "a.example.net", "/en/x", "example.net/en/"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/"),
    ("ftp://sub.site.net", "sub.site.net", "", None),
    ("x://Müller.ORG/fr/#/", "müller.org", "/fr/", "org/fr/"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None),
    ("http://example.com?/de/", "example.com", "", None),
    ("no scheme net/", "", "", None), ("", "", "", None), (None, "", "", None),
    ("a://b.net/c://d.org/fr/", "b.net", "/c://d.org/fr/", "net/"),
]


def test_parts_and_rules(spark):
    urls = spark.createDataFrame([(i, c[0], "kept") for i, c in enumerate(CASES)], "id int, url string, host string")
    rows = url_filter.judge(urls, None, url_filter.RULES).orderBy("id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [c[1:] for c in CASES]
    assert [r["verdict"] for r in rows[:4]] == ["allow", "block", "allow", "allow"]


def test_learns_from_hosts_and_paths(spark):
    good = [(f"http://news{i}.example.org/article/{i}",) for i in range(40)]
    bad = [(f"http://win-casino{i}.example.org/bonus/{i}",) for i in range(40)]
    urls = spark.createDataFrame(good + bad, "url string").withColumn("blocked", F.col("url").contains("casino"))
    host, path = url_filter.url_parts(F.col("url"))
    model = url_filter.fit(urls.select(host.alias("host"), path.alias("path"), "blocked"))
    new = spark.createDataFrame([("http://top-casino.example.com/bonus",), ("http://news.example.com/article/9",), (None,)],
                                "url string")
    rows = url_filter.judge(new, model, {}).collect()
    assert [r["verdict"] for r in rows[:2]] == ["block", "allow"] and rows[2]["verdict"] in ("allow", "block")


@pytest.mark.parametrize("rows", [[], [("a", "/", True)]])
def test_too_few_labels(spark, rows):
    model = url_filter.fit(spark.createDataFrame(rows, "host string, path string, blocked boolean"))
    urls = spark.createDataFrame([("http://a/",)], "url string")
    assert url_filter.judge(urls, model, {}).first()["verdict"] == ("block" if rows else "allow")

"""URL verdicts: rules against plain string handling, and what the trees learn."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from starmart.llm import urls


def plain(url: str | None) -> tuple[str, str, str | None, str | None]:
    if url is None or "://" not in url:
        host = path = ""
    else:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [
        (len(h + p), h + p, verdict) for verdict, h, p in urls.RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return host, path, *(max(fits)[1:] if fits else (None, None))


ODD = [
    None, "", "no scheme", "http://", "http://NET/", "http://a.net", "http://a.net?x=/", "https://EXAMPLE.net/en/x?q#f",
    "https://example.net/english", "http://notexample.com/de/", "http://x.example.com/de/1", "ftp://org/fr/", "http://borg/fr/",
    "http://a.org/fr", "http://É.ORG/fr/é", "x://y://z.net/", "http://a.net/" + "long/" * 3000, "http://a.net/\nsecond line",
]


def pages(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "page_id long, url string")
    for name in ("host", "path", "suffix", "label", "features", "prediction", "found"):
        df = df.withColumn(name, df["page_id"])
    return df


def test_rules(spark):
    rows = urls.judge_urls(pages(spark, ODD * 2)).collect()
    assert len(rows) == 2 * len(ODD)
    for r in rows:
        host, path, rule, verdict = plain((ODD * 2)[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_trees_generalise_from_listed_urls(spark):
    """Blocked hosts get long numeric paths here, allowed ones short words; all made up for the test."""
    bad = [f"http://s{i}.bad.test/{i * 7919:012d}/{i:09d}?a={i}&b=1&c=2" for i in range(300)]
    good = [f"http://good{i % 7}.test/page/about" for i in range(300)]
    unlisted = [f"http://s{i}.new.test/{i * 104729:012d}/{i:09d}?a={i}&b=3&c=4" for i in range(20)]
    rules = [("block", "bad.test", "/"), *[("allow", f"good{i}.test", "/") for i in range(7)]]
    rows = urls.judge_urls(pages(spark, bad + good + unlisted), rules).where("rule IS NULL").collect()
    assert len(rows) == 20 and sum(r["verdict"] == "block" for r in rows) >= 12


def test_few_blocked_urls_among_many_still_train(spark):
    """One in 150 listed URLs is blocked and most are outside the sample; all made up for the test."""
    bad = [f"http://s{i}.bad.test/{i * 7919:012d}/{i:09d}?a={i}&b=1&c=2" for i in range(200)]
    good = [f"http://good{i % 7}.test/page{i}/about" for i in range(30_000)]
    rules = [("block", "bad.test", "/"), *[("allow", f"good{i}.test", "/") for i in range(7)]]
    host, path = urls.host_and_path()
    rows = urls.lexical_features(
        pages(spark, bad + good).select("page_id", "url", host.alias("host"), path.alias("path"))
        .withColumn("found", urls.rule_for(rules))
    ).selectExpr("*", "0.5 AS suffix_share", "0.1 AS suffix_blocked")
    held_out = F.col("page_id") % 5 == 0
    model = urls.train(rows.where(~held_out), max_urls=200)
    judged = model.transform(rows.where(held_out)).groupBy((F.col("found.verdict") == "block").alias("bad")).agg(F.avg("prediction")).collect()
    found = dict(map(tuple, judged))
    assert found[True] > 0.9 and found[False] < 0.01


def test_no_pages_or_no_blocked_ones(spark):
    assert urls.judge_urls(pages(spark, ODD).limit(0)).count() == 0
    rows = urls.judge_urls(pages(spark, ["http://a.test/", None])).collect()
    assert [r["verdict"] for r in rows] == ["allow", "allow"]

"""URL rules on hand-written addresses, and the models on unseen ones."""

from __future__ import annotations

import random

from loglens.llm import url_filter

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
SCHEMA = "page_id long, url string, host string, verdict string"


def judge(spark, *urls, rules=RULES):
    table = spark.createDataFrame([(k, u, "own", "own") for k, u in enumerate(urls)], SCHEMA)
    return {r["page_id"]: r for r in url_filter.judge_urls(table, rules).collect()}


def test_rules(spark):
    found = judge(
        spark, "https://A.Example.com/en/x?q=/y#z", "http://www.example.com/en/", "http://m.www.example.com/en/1", "http://www.example.com/EN/", "http://example.com",
        "http://notexample.com/en/", "x://h.net/es/?a://b", "http://user@h.org:80?x", "no address", None, "", "a://b/c://d/e", "http://com/",
    )
    assert [tuple(found[k][c] for c in ("host", "path", "rule")) for k in range(13)] == [
        ("a.example.com", "/en/x", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"), ("m.www.example.com", "/en/1", "www.example.com/en/"),
        ("www.example.com", "/EN/", "com/"), ("example.com", "", None), ("notexample.com", "/en/", "com/"), ("h.net", "/es/", "net/es/"),
        ("user@h.org:80", "", None), ("", "", None), ("", "", None), ("", "", None), ("b", "/c://d/e", None), ("com", "/", "com/"),
    ]
    assert [found[k]["verdict"] for k in (0, 1, 3, 6)] == ["block", "allow", "allow", "block"]
    assert all(r["verdict"] in ("allow", "block") for r in found.values())


def test_models_judge_unseen_urls(spark):
    rng = random.Random(0)
    name = lambda letters: "".join(rng.choices(letters, k=8))
    good, bad = "abcdefgh", "stuvwxyz"
    urls = [f"http://good.com/{name(good)}/{name(good)}" for _ in range(400)] + [f"http://bad.net/{name(bad)}/{name(bad)}" for _ in range(400)]
    urls += [f"http://new.org/{name(letters)}/{name(letters)}" for letters in (good, bad) for _ in range(200)]
    found = judge(spark, *urls, rules=[("allow", "good.com/"), ("block", "bad.net/")])
    right = [found[800 + k]["verdict"] == ("allow" if k < 200 else "block") for k in range(400)]
    assert sum(right) >= 380


def test_without_examples_of_both_kinds_all_is_allowed(spark):
    found = judge(spark, "http://a.com/x", "http://b.org/y", "http://" + "long/" * 100_000)
    assert {r["verdict"] for r in found.values()} == {"allow"} and found[1]["score"] is None
    assert judge(spark) == {}

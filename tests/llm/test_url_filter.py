"""URL verdicts on made-up addresses."""

from pyspark.sql import functions as F

from lendflow.llm.url_filter import UrlRule, host_and_path, judge_urls, mine_rules

RULES = [UrlRule("com", "", "allow"), UrlRule("shop.com", "en/", "block"), UrlRule("a.shop.com", "en/", "allow")]


def test_host_and_path(spark):
    cases = {
        "https://WWW.Example.com/En/a?b#c": ("www.example.com", "/En/a"),
        "http://x.org": ("x.org", ""),
        "http://x.org?q=/a": ("x.org", ""),
        "http://x.org#a/b": ("x.org", ""),
        "x.org/en": ("", ""),
        "a://b://c/d": ("b:", "//c/d"),
        "://É.org/é": ("É.org", "/é"),
        "": ("", ""),
        "http://x.org/a\nb": ("x.org", "/a\nb"),
        None: ("", ""),
    }
    df = spark.createDataFrame([(url,) for url in cases], "url string")
    got = {r.url: (r.h, r.p) for r in df.select("url", *[c.alias(n) for c, n in zip(host_and_path(F.col("url")), "hp")]).collect()}
    assert got == cases


def test_longest_rule_decides_and_mined_rules_fill_gaps(spark):
    urls = [f"http://n{i}.shop.com/en/spam/{i}" for i in range(30)] + [f"http://n{i}.com/news/{i}" for i in range(30)]
    urls += ["http://a.shop.com/en/x", "http://xshop.com/en/x", "http://b.org/spam/7", "http://b.org/news/7", "http://b.org/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("verdict", F.lit("clash"))
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got[0] == ("shop.com/en/", "block") and got[30] == ("com/", "allow")
    assert [got[i] for i in range(60, 66)] == [
        ("a.shop.com/en/", "allow"), ("com/", "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")
    ]
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert judge_urls(pages.union(pages), RULES).count() == 2 * len(urls)


def test_mined_rules_are_short_and_sure(spark):
    rows = [(["x", "y"], True)] * 9 + [(["x", "z"], True)] * 9 + [(["y"], False)] * 9 + [([], True)]
    mined = mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean"), 0.1, 0.8).collect()
    assert sorted((r.tokens, r.confidence) for r in mined) == [(["x"], 1.0), (["z"], 1.0)]


def test_a_third_path_of_a_host_stays_allowed(spark):
    rules = [UrlRule("com", "", "allow"), UrlRule("net", "es/", "block"), UrlRule("net", "fr/", "block")]
    urls = [f"http://site.net/{part}/news/{i}" for i in range(20) for part in ("es", "fr", "en")] + ["http://a.com/en/x"] * 9
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    verdicts = {r.url: r.verdict for r in judge_urls(pages, rules).join(pages, "page_id").collect()}
    assert {url for url, verdict in verdicts.items() if verdict == "allow"} == {url for url in urls if "/en/" in url}


def test_long_shared_paths_are_one_token(spark):
    path = [f"path:part{i}" for i in range(40)]
    rows = [(path, True)] * 9 + [(["path:part0x"], False)] * 9
    mined = mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean"), 0.1, 0.8).collect()
    assert [(r.tokens, r.confidence) for r in mined] == [(sorted(path), 1.0)]

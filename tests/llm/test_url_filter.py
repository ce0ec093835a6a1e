"""Verdicts on addresses against a plain search of all rules."""

import random

from pyspark.sql import functions as F

from loanbook.llm import url_filter
from loanbook.llm.url_filter import judged


def frames(spark, urls, rules, unwanted):
    return (spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash")),
            spark.createDataFrame(rules, "address string, verdict string"), spark.createDataFrame([(a,) for a in unwanted], "address string"))


def by_hand(url, rules, unwanted):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host):].split("?")[0].split("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)

    def covers(entry):
        of, _, below = entry.partition("/")
        at = entry[len(of):]
        return (host == of or host.endswith("." + of)) and (path.startswith(at) if at.endswith("/") else path == at)

    fit = [(len(a), a.split("/")[0].count("."), a, v) for a, v in rules if covers(a)]
    if fit:
        return host, path, max(fit)[2], max(fit)[3]
    return host, path, None, "block" if any(map(covers, unwanted)) else "allow"


def test_longest_rule_then_the_list_decides(spark):
    rules = [("net/", "block"), ("a.net/en/", "allow"), ("b.a.net/en/x", "block"), ("org", "block"), ("com/a/b/", "allow")]
    unwanted = ["spam.com/", "b.a.org/en/", "c.com/x.html"]
    draw = random.Random(6)
    urls = [f"{draw.choice(['http', 'HTTPS', ''])}{draw.choice(['://', '://', '://', ':/'])}{draw.choice(['', 'b.', 'B.A.', 'spam.', 'xa.', 'É.'])}"
            f"{draw.choice(['a.net', 'net', 'a.org', 'org', 'com', 'c.com', 'NET', 'spam.com'])}"
            f"{draw.choice(['', '/', '/en', '/en/', '/en/x', '/en/xy', '/a/b/c', '/a/b', '/EN/', '/x.html', '//', '/é/'])}"
            f"{draw.choice(['', '?q=://a.net/', '#top', '?/en/', '#?'])}" for _ in range(1500)]
    urls += [None, "", "://", "://net", "x://net/\n/b?c", "http://" + "a." * 5000 + "net" + "/b" * 5000]
    found = judged(*frames(spark, urls, rules, unwanted)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [(i, *by_hand(u, rules, unwanted)) for i, u in enumerate(urls)]


def test_long_lists_and_a_filter_that_lets_everything_pass(spark, monkeypatch):
    rules = [(f"s{i}.net/{i % 7}/", ["allow", "block"][i % 2]) for i in range(3000)]
    urls = [f"http://www.s{i}.net/{i % 5}/page" for i in range(4000)]
    expected = [(i, *by_hand(u, [rules[i]] if i < 3000 else [], [])) for i, u in enumerate(urls)]
    tables = frames(spark, urls, rules, [])
    assert sorted(map(tuple, judged(*tables).collect())) == expected
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", 1)
    monkeypatch.setattr("loanbook.llm.scratch.BROADCAST_ROWS", 10)
    assert sorted(map(tuple, judged(*tables).collect())) == expected


def test_odd_entries_and_tables(spark):
    rules = [(None, "block"), ("", "block"), ("HTTP://A.net/x/?q#f", "allow"), ("b.net/", "allow"), ("b.net/", "block")]
    pages, listed, unwanted = frames(spark, ["http://a.net/x/y", "http://b.net/", "http://b.net/"], rules, [None])
    found = [(r["rule"], r["verdict"]) for r in judged(pages, listed, unwanted).orderBy("page_id").collect()]
    assert found == [("a.net/x/", "allow"), ("b.net/", "block"), ("b.net/", "block")]
    assert judged(pages.limit(0), listed, unwanted).count() == 0
    assert {r["verdict"] for r in judged(pages, listed.limit(0), unwanted.limit(0)).collect()} == {"allow"}

from __future__ import annotations

import random
import re

from placelens.llm import url_filter as u


def plain_verdict(url, rules):
    """Every rule against the url."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_equals_testing_every_rule(spark):
    rng = random.Random(4)
    labels, folders = ["a", "b", "shop", "net", "org"], ["/", "/x/", "/x/y/", "/en", ""]

    def host(n):
        return ".".join(rng.choices(labels, k=rng.randint(1, n)))

    rules = {(host(3), rng.choice(folders)): rng.choice(["block", "allow"]) for _ in range(40)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"{rng.choice(['http', 'https', 'x'])}://{host(5).upper() if i % 3 else host(5)}{rng.choice(folders)}{rng.choice(['', 'p1', '?q=/x/', '#f'])}" for i in range(800)]
    urls += [None, "", "no scheme", "://", "http://", "http:///x/", "HTTP://É.NET/x/", "http://a..net/", "a://b://c/x", "http://" + "a." * 2000 + "net/x/"]
    pages = spark.createDataFrame([(i, x, "old") for i, x in enumerate(urls)], "page_id long, url string, host string")
    found = u.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        assert tuple(r)[1:] == plain_verdict(urls[r["page_id"]], rules), urls[r["page_id"]]


def test_cascade_is_exact_on_its_closed_set(spark, monkeypatch):
    monkeypatch.setattr(u, "FALSE_POSITIVES", 0.4)  # so that several levels are needed
    keys = [(f"key{i}",) for i in range(4000)]
    listed, others = keys[:500], keys[500:]
    cascade = u.build_cascade(*(spark.createDataFrame(k, "key string") for k in (listed, others)))
    assert len(cascade.filters) > 2
    assert all(k in cascade for (k,) in listed)
    assert not any(k in cascade for (k,) in others)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    assert [r["verdict"] for r in u.filter_urls(pages, rules).collect()] == ["block", "block", "allow"]
    assert [r["verdict"] for r in u.filter_urls(pages, rules.limit(0)).collect()] == ["allow"] * 3
    assert u.filter_urls(pages.limit(0), rules).count() == 0

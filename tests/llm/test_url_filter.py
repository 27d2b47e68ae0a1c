from __future__ import annotations

import fnmatch
import random

from odd_texts import ODD

from transitscore.llm.url_filter import UNWANTED_PAGES, Rule, judged_urls

RULES = [
    Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"), Rule("net/fr/", "block"), Rule("a-very-long-host-name.example.org/with/a/long/path/", "block"),
]


def expected(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([len(rest), *(rest.find(c) for c in "/?#" if c in rest)])
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        r for r in RULES
        if ("." + host).endswith("." + r.address.split("/", 1)[0]) and path.startswith("/" + r.address.split("/", 1)[1])
    ]
    if fits:
        best = max(fits, key=lambda r: len(r.address))
        return host, path, best.address, best.verdict
    unwanted = any(fnmatch.fnmatchcase(host + path, g) for g in UNWANTED_PAGES)
    return host, path, None, "block" if unwanted or not host else "allow"


def test_equals_plain_rules(spark):
    rng = random.Random(1)
    hosts = ["example.com", "WWW.example.com", "m.example.net", "com", "xcom", "a.b.org", "", "évil.com", "net", "a-very-long-host-name.example.org"]
    paths = ["", "/", "/en/", "/en", "/es/1.html", "/fr/x?q=/en/", "/x.com/en/", "#/en/", "?a=b://c", "/login", "/a.exe", "/with/a/long/path/é"]
    urls = [f"{rng.choice(['http', 'https', 'x://y'])}://{h}{p}" for h in hosts for p in paths]
    urls += [*ODD, "http:/example.com/", "://", "http://a\nb.com/en/", "http://example.com/" + "long/" * 3000]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(df, RULES).collect()}
    for i, url in enumerate(urls):
        assert got[i] == expected(url), url
    assert judged_urls(df.limit(0), RULES).collect() == []
    assert judged_urls(df, [], unwanted=[]).filter("rule is not null or unwanted is not null").count() == 0

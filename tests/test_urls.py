"""URL decoding, splitting, suffix splitting and the 27 features."""

from __future__ import annotations

import ipaddress
import random
import urllib.parse

import pytest
from pyspark.sql import functions as F

from hookline.functions.features import FEATURE_NAMES
from hookline.functions.text import WHITESPACE
from hookline.functions.urls import decode_url, is_ip_netloc, url_parts
from hookline.operators.featurize import url_features, with_url_parts

# Expected feature vectors (F1-F27 in order, ratios to four places).
VECTORS = {
    "https://www.example.com/": "24 3 1 0 1 2 0 0 0 0 1 1 0 0 0.0 0 6 0.25 0 0 3 0 0 0 15 0.4167 0",
    "http://192.168.0.1/login.php": "28 3 0 1 0 4 1 8 0 0 1 0 0 0 0.2857 1 8 0.2857 1 0 0 0 0 0 11 0.3929 1",
    "http://192.168.0.1:8080/": "24 3 0 1 0 3 0 12 0 0 1 0 0 0 0.5 1 8 0.3333 0 0 0 0 0 0 16 0.4583 0",
    "https://a.b.my-shop.co.uk/x/y/?user=1&&b=2#top": "46 5 1 0 1 4 0 2 1 0 1 2 1 1 0.0435 0 17 0.3696 2 2 5 1 1 0 17 0.1957 0",
    "https://bit.ly/3abc": "19 3 1 0 1 1 0 1 0 0 1 0 0 0 0.0526 0 5 0.2632 1 0 2 0 0 1 6 0.4737 0",
    "http://bob:pw@host.notatld/a//b": "31 5 0 1 0 1 0 0 0 1 2 1 0 0 0.0 1 9 0.2903 3 0 0 0 1 0 19 0.3226 0",
    "http://r.net/go?u=https%3A%2F%2Fp.com%2Fx": "33 6 0 1 1 2 0 0 0 0 2 0 0 1 0.0 0 12 0.3636 1 1 3 0 0 0 5 0.2424 0",
    "example.com/LOGIN?monkey=1": "26 1 0 0 0 1 0 1 0 0 0 0 0 1 0.0385 0 4 0.1538 2 1 3 0 1 0 0 0.3462 0",
    "https://x.github.io/caf%C3%A9+1": "26 3 1 0 1 2 0 1 0 0 1 1 0 0 0.0385 0 7 0.2692 1 0 2 0 0 0 11 0.3846 0",
}


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return [r[0] for r in df.select(expr(F.col("v"))).orderBy(F.monotonically_increasing_id()).collect()]


def test_feature_vectors(spark, rules):
    urls = list(VECTORS)
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id long, url string")
    got = {r["id"]: r for r in url_features(df, rules, keep=["id"]).collect()}
    for i, u in enumerate(urls):
        want = VECTORS[u].split()
        row = got[i]
        for name, w in zip(FEATURE_NAMES, want):
            v = row[name]
            if isinstance(v, float):
                assert round(v, 4) == pytest.approx(float(w), abs=1e-4), (u, name)
            else:
                assert v == int(w), (u, name, v)


def test_feature_types_and_no_python_udf(spark, rules):
    df = spark.createDataFrame([(1, "http://a.com/")], "id long, url string")
    out = url_features(df, rules, keep=["id"])
    kinds = dict(out.dtypes)
    assert kinds["ratio_of_digits"] == "double" and kinds["url_length"] == "int"
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_decode_edge_cases(spark):
    got = _one_column(spark, ["a+b", "100%zz", "%2520", "a%ff", "caf%C3%A9", " \t x%41 　"], decode_url)
    assert got == ["a+b", "100%zz", "%20", "a�", "café", "xA"]


def _random_url(rng: random.Random) -> str:
    # Made-up URL-like strings for the comparison, mixing escapes, separators and non-ASCII.
    pieces = ["http", "https", "ftp", ":", "//", "/", "?", "#", ";", "@", "a", "B", "1", ".", "-", "+",
              "%", "%2", "%41", "%e2%82%ac", "%ED%A0%80", "%zz", "é", "ж", " ", "\t", "&", "=", "[", "]", "x.com"]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))


def test_decode_matches_unquote(spark):
    rng = random.Random(7)
    values = [_random_url(rng) for _ in range(3000)]
    got = _one_column(spark, values, decode_url)
    want = [urllib.parse.unquote(v.strip(WHITESPACE)) for v in values]
    assert got == want


def test_split_matches_urlparse(spark):
    rng = random.Random(11)
    values = [_random_url(rng).replace("[", "").replace("]", "") for _ in range(3000)]
    values += ["http://a.com/a#b?c=1", "example.com:80/a", "HTTP://X.com/p;q?z#f", "//host/x", "a:b:c"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    rows = df.select("i", url_parts(F.col("v")).alias("p")).collect()
    got = {r["i"]: tuple(r["p"]) for r in rows}
    for i, v in enumerate(values):
        p = urllib.parse.urlparse(v)
        assert got[i] == (p.scheme, p.netloc, p.path, p.query, p.fragment), v


def _py_is_ip(netloc: str) -> int:
    try:
        ipaddress.ip_address(netloc)
        return 1
    except ValueError:
        return 0


def test_is_ip_matches_ipaddress(spark):
    rng = random.Random(3)
    values = ["01.2.3.4", "[::1]", "::1", "1.2.3.4", "256.1.1.1", "1.2.3.4:80", "a@1.2.3.4", "fe80::1%eth0",
              "::ffff:1.2.3.4", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1::2::3", ":::", "::", "1.2.3", "١.2.3.4"]
    for _ in range(3000):
        if rng.random() < 0.5:
            parts = [format(rng.randint(0, 0xFFFF), "x") for _ in range(rng.randint(1, 9))]
            s = ":".join(parts)
            if rng.random() < 0.5:
                k = rng.randint(0, len(s))
                s = s[:k] + ":" + s[k:]
        else:
            s = ".".join(str(rng.choice([0, 1, 9, 10, 99, 100, 199, 200, 249, 250, 255, 256, "00", "01"])) for _ in range(rng.randint(3, 5)))
        values.append(s)
    got = _one_column(spark, values, lambda c: is_ip_netloc(c).cast("int"))
    assert got == [_py_is_ip(v) for v in values]


def test_split_domains_rules(spark, rules):
    cases = {
        "http://a.city.kawasaki.jp/": ("a", "city", "kawasaki.jp"),
        "http://x.kawasaki.jp": ("", "", "x.kawasaki.jp"),
        "http://www.ck/": ("", "www", "ck"),
        "http://foo.ck": ("", "", "foo.ck"),
        "https://x.github.io/a": ("x", "github", "io"),
        "http://bob:pw@Host.Example.CO.UK:8080/": ("host", "example", "co.uk"),
        "x.xn--p1ai/a": ("", "x", "xn--p1ai"),
        "http://пример.рф/": ("", "пример", "рф"),
        "http://192.168.0.1/": ("", "192.168.0.1", ""),
        "http://[::1]:80/": ("", "[::1]", ""),
        "http://example.com./": ("", "example", "com"),
        "http://localhost/": ("", "localhost", ""),
        "": ("", "", ""),
    }
    df = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "id long, url string")
    got = {r["id"]: (r["subdomain"].lower(), r["domain"].lower(), r["suffix"].lower()) for r in with_url_parts(df, rules).collect()}
    for i, (u, want) in enumerate(cases.items()):
        assert got[i] == want, u


def test_every_row_gets_features(spark, rules):
    # Made-up malformed inputs: unbalanced brackets, control characters, very long text.
    odd = ["http://[abc/", "\x00\x01http://a.com", "%", "::::", "a" * 5000, "http://ex ample.com/x y", "NA"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(odd)], "id long, url string")
    rows = url_features(df, rules, keep=["id"]).collect()
    assert len(rows) == len(odd)
    assert all(r[n] is not None for r in rows for n in FEATURE_NAMES)

"""Connected groups against a plain union of sets; campaigns and domain reputation on made-up tables."""

from __future__ import annotations

import random
import shutil

import pytest

from hookline.operators.components import connected_groups
from hookline.plans import infrastructure


def _merged(links):
    groups = []
    for member, tie in links:
        new = {("member", member)} | ({("tie", tie)} if tie is not None else set())
        apart = [g for g in groups if not g & new]
        groups = [*apart, new.union(*(g for g in groups if g & new))]
    return {frozenset(m for kind, m in g if kind == "member") for g in groups}


def test_groups_equal_merged_sets(spark):
    rng = random.Random(3)
    chain = [(f"c{k + step}", f"t{k}") for k in range(60) for step in (0, 1)]
    hub = [(f"h{k}", "hub") for k in range(50)]
    rest = [(f"r{rng.randrange(80)}", rng.choice([None, f"s{rng.randrange(60)}"])) for _ in range(90)]
    links = chain + hub + rest + rest[:9]
    rows = connected_groups(spark.createDataFrame(links + [(None, "hub")], "member string, tie string")).collect()
    found = {}
    for r in rows:
        found.setdefault(r.group, set()).add(r.member)
    assert len(rows) == len({m for m, _ in links}) and all(g in members for g, members in found.items())
    assert set(map(frozenset, found.values())) == _merged(links)


def test_no_links_give_no_groups(spark):
    assert connected_groups(spark.createDataFrame([], "member string, tie string")).isEmpty()


@pytest.fixture(scope="module")
def sources(spark, tables, tmp_path_factory):
    """Tables with the usual columns, empty but for the given made-up ones."""
    folder = str(tmp_path_factory.mktemp("sources"))
    feed = [  # url, address
        ("http://a.example.com/1", "192.0.2.1"), ("HTTP://A.EXAMPLE.COM:80/2", ""), ("http://b.example.net/", " 192.0.2.1 "),
        ("http://b.example.net/", "192.0.2.9"), ("http://192.0.2.7/x", "192.0.2.9"), ("http://alone.example.org/", None),
        ("/no-host", None), ("/no-host-either", ""), ("  ", "192.0.2.1"), (None, "192.0.2.1"),
    ]
    rows = {
        "feed_snapshots": [{"snapshot_id": k % 3, "url": u, "ip_address": ip} for k, (u, ip) in enumerate(feed + feed[:4])],
        "crawl_pages": [{"page": p, "rank": r} for p, r in [
            ("https://x.example.co.uk/x", 5000), ("HTTP://Y.EXAMPLE.CO.UK:80", 1000), ("https://x.example.co.uk/x ", None), ("https://q.example.org", None)]],
        "blocklist_entries": [{"threat": {"url": u}, "threat_type": t} for u, t in [
            ("http://b.example.net/", "SOCIAL_ENGINEERING"), ("http://c.example.net/", "SOCIAL_ENGINEERING"), (None, "SOCIAL_ENGINEERING"),
            ("http://uncounted.example/", "NO_SUCH_TYPE")]],
    }
    for name, made in rows.items():
        schema = spark.read.parquet(f"{tables}/{name}.parquet").schema
        full = [tuple(row.get(f.name) for f in schema) for row in made]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
    shutil.copy(f"{tables}/suffix_rules.parquet", folder)
    return folder


def test_campaigns_join_hosts_and_addresses(spark, sources):
    rows = {r.url: tuple(r)[1:] for r in infrastructure.phishing_campaigns(spark, sources).collect()}
    large = ("HTTP://A.EXAMPLE.COM:80/2", 4, 3)
    assert rows == {
        "http://a.example.com/1": large, "HTTP://A.EXAMPLE.COM:80/2": large, "http://b.example.net/": large, "http://192.0.2.7/x": large,
        "http://alone.example.org/": ("http://alone.example.org/", 1, 1),
        "/no-host": ("/no-host", 1, 0), "/no-host-either": ("/no-host-either", 1, 0),
    }


def test_reputation_brings_sources_together(spark, sources):
    rows = {r.registrable_domain: tuple(r)[1:] for r in infrastructure.domain_reputation(spark, sources).collect()}
    assert rows["example.co.uk"] == (1000, 2, 0, 0) and rows["example.net"] == (None, 0, 1, 2)
    assert rows["192.0.2.7"] == (None, 0, 1, 0) and rows["example.org"] == (None, 1, 1, 0) and rows["example.com"] == (None, 0, 2, 0)
    assert "uncounted.example" not in rows and "" not in rows

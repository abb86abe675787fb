from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from diceforge.llm.revisits import FIXED_HEADERS, canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string, outcome int"


def test_canonical_urls(spark):
    cases = {
        "HTTP://www.Shop.example:80#top": "shop.example/",
        "https://shop.example/A/?b=2&a=1#x": "shop.example/A/?a=1&b=2",
        "https://shop.example:8443/": "shop.example:8443/",
        "shop.example?": "shop.example/",
        None: None,
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", canonical_url(F.col("url")).alias("to"))
    assert {r.url: r.to for r in rows.collect()} == cases


def test_revisits_match_brute_force_with_one_common_url(spark):
    rng, start = random.Random(4), datetime(2020, 1, 1)
    rows = []
    for i in range(1500):
        url = rng.choice(["http://a.example/", f"https://b.example/{rng.randrange(40)}"])
        at = rng.choice([start + timedelta(seconds=rng.randrange(900)), start + timedelta(days=1), None if i % 50 == 0 else start])
        tags = {"etag": rng.choice(["1", "2"])} if rng.random() < 0.7 else {}
        if rng.random() < 0.7:
            tags["last-modified"] = rng.choice(["x", "y"])
        status = rng.choice([200, 304, 304, 404])
        rows.append((i, url, at, status, {**tags, "date": str(i), "content-length": str(i)}, f"body {i}" if status == 200 and i % 9 else None, 0))
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    revisits = [r for r in rows if r[3] == 304]
    assert sorted(found) == [r[0] for r in revisits]
    for i, url, at, _, headers, _, _ in revisits:
        earlier = [r for r in rows if r[3] == 200 and r[5] and r[1] == url and at and r[2] and r[2] < at]
        if not earlier:
            assert (found[i].outcome, found[i].refers_to, found[i].body) == ("missing", None, None)
            continue
        source = max(earlier, key=lambda r: (r[2], r[0]))
        checks = [headers[k] == source[4][k] for k in ("etag", "last-modified") if k in headers and k in source[4]]
        outcome = "unchecked" if not checks else "resolved" if checks[0] else "changed"
        assert (found[i].outcome, found[i].refers_to) == (outcome, source[0])
        if outcome == "resolved":
            allowed = {k: v for k, v in headers.items() if k not in FIXED_HEADERS}
            assert found[i].headers == {**source[4], **allowed} and found[i].body == source[5]
        else:
            assert found[i].headers == headers and found[i].body is None


def test_odd_rows(spark):
    at = datetime(2020, 1, 2)
    rows = [(1, "u.example/", at, 304, None, None, 0), (1, "u.example/", at, 304, None, None, 0), (2, None, at, 304, {}, None, 0), (None, "u.example/", at, 304, {}, None, 0)]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.record_id, r.outcome) for r in found) == [(1, "missing"), (2, "missing")]
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0

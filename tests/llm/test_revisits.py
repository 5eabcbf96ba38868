import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chargegrid.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, digest string, page string"


def test_canonical_addresses(spark):
    same = ["http://www.Site.example/a/?b=2&a=1#x", "https://site.example:443/a?a=1&b=2&utm_source=z", "site.example/a/index.html?ref=q&a=1&b=2"]
    other = ["http://site.example/A?a=1&b=2", "http://m.site.example/a?a=1&b=2", "http://site.example/a", ""]
    df = spark.createDataFrame([(u,) for u in same + other + [None]], "url string")
    got = [r.c for r in df.select(canonical_url(F.col("url")).alias("c")).collect()]
    assert set(got[:3]) == {"site.example/a?a=1&b=2"} and len(set(got[2:])) == 6 and got[-1] is None


def test_codes_and_dots_in_addresses(spark):
    pairs = {
        "http://h.example/%7euser/%41": "http://h.example/~user/A",
        "http://h.example/a/../b/./c": "http://h.example/b/c",
        "http://h.example/../a%2fb%": "http://h.example/a%2Fb%",
        "http://h.example/a?q=%c3%a9&p=100%": "http://h.example/a?p=100%&q=%C3%A9",
    }
    df = spark.createDataFrame(list(pairs.items()), "a string, b string")
    for r in df.select("a", canonical_url(F.col("a")).alias("x"), canonical_url(F.col("b")).alias("y")).collect():
        assert r.x == r.y, r.a


def test_weak_tags_match_strong_ones(spark):
    at = datetime(2026, 1, 1)
    rows = [(1, "u", at, 200, {"ETag": '"x"'}, "d", ""), (2, "u", at, 304, {"ETag": 'W/"x"'}, None, ""), (3, "u", at, 304, {"ETag": 'W/"y"'}, None, "")]
    assert {r.record_id: r.outcome for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()} == {2: "resolved", 3: "changed"}


def test_matches_a_search_through_all_earlier_responses(spark):
    rng, start = random.Random(4), datetime(2026, 1, 1)
    # Made-up captures: few addresses over some days, so that revisits often look back over hours.
    rows = []
    for i in range(600):
        at = start + timedelta(minutes=rng.randrange(4000))
        headers = {"ETag": rng.choice("ab"), "Date": str(i), "Content-Length": str(i)}
        rows.append((i, f"http://h.example/{rng.choice('xyz')}", at, rng.choice([200, 304, 304, 404]), headers, None, "p"))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == sum(r[3] == 304 for r in rows)
    for i, url, at, status, headers, _, _ in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if r[3] == 200 and r[1] == url and r[2] <= at]
        stored = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        assert got[i].refers_to == (stored and stored[0])
        assert got[i].outcome == ("missing" if not stored else "resolved" if stored[4]["ETag"] == headers["ETag"] else "changed")
        if got[i].outcome == "resolved":
            assert got[i].headers == {"etag": headers["ETag"], "date": str(i), "content-length": str(stored[0])}


def test_odd_rows(spark):
    at = datetime(2026, 1, 1)
    rows = [(1, "u", at, 200, None, "d", ""), (2, "u", at, 304, None, "d", ""), (3, "u", at, 304, {"ETag": "1", "etag": "2"}, None, "")]
    rows += [(4, None, at, 304, None, None, ""), (5, "u", None, 304, None, None, ""), (2, "u", at, 304, None, "d", ""), (6, "u", at, None, None, None, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.record_id, r.outcome) for r in resolve_revisits(df).collect())
    assert got == [(2, "resolved"), (2, "resolved"), (3, "changed"), (4, "missing"), (5, "missing")]
    assert resolve_revisits(df.limit(0)).count() == 0

"""URL verdicts, archives and vector search against plain restatements, on made-up rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tsforge.llm import components, elias_fano, urlfilter, vectors, warc
from tsforge.session import scratch_path

URLS = ["http://Example.com/en/a?b#c", "https://www.example.com/en/", "http://x.org", "http://spam-farm.org/x", "no scheme", "", None, "http:///p", "http://a.b.net/es/1", "http://net/fr/", "http://é.com/ü b"]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    got = urlfilter.judge_urls(pages, urlfilter.ADDRESS_RULES, urlfilter.unwanted_hosts(pages)).collect()
    assert len(got) == len(URLS) * 2
    for row in got:
        rest = (URLS[row.page_id % len(URLS)] or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [r for r in urlfilter.ADDRESS_RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        verdict = urlfilter.ADDRESS_RULES[rule] if rule else "block" if "spam" in host else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
    assert urlfilter.judge_urls(pages.limit(0), urlfilter.ADDRESS_RULES, urlfilter.unwanted_hosts(pages)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 40, 9000])
def test_cascade_is_exact_over_its_universe(n):
    keys = np.random.default_rng(1).integers(0, 2**63, 10000).astype(np.uint64)
    levels = urlfilter.build_cascade(keys[:n], keys[n:])
    assert (urlfilter.in_cascade(levels, keys) == (np.arange(10000) < n)).all()


def test_archived_pages_come_back_whole(spark):
    long = "<p>é</p>" * 40
    rows = [(5, "http://b.org/1", long), (2, "http://a.org/1", long), (3, "http://a.org/1", "short"), (4, None, "short"), (6, "http://a.org/ \n", None), (7, "x", ""), (7, "x", ""), (9, "http://b.org/1", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = scratch_path(spark, "test-archive")
    _, index = warc.archive_pages(pages, folder)
    got = warc.read_records(warc.find_captures(pages, index, folder), folder).collect()
    want = Counter()
    for page_id, _, html in rows:
        first = 2 if html == long else page_id
        data = (html or "").encode()
        want[page_id, "response" if first == page_id else "revisit", None if first == page_id else first, len(data), hashlib.sha256(data).hexdigest(), data if first == page_id else None] += 1
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in got) == want
    _, index = warc.archive_pages(pages.limit(0), folder)
    assert warc.find_captures(pages.limit(0), index, folder).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 8)).astype(np.float32)
    points[100:400] = points[100]  # a frequent vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5100, [0.0] * 8), (5200, [1.0, None] + [1.0] * 6), (5300, [float("nan")] * 8), (5400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vectors.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        distance[q] = np.inf
        near = np.lexsort((np.arange(3000), distance))[:10]
        hits += len({int(i) for i in near} & {found[q, k][0] for k in range(1, 11)})
        assert all(np.isclose(distance[i], d) for i, d in (found[q, k] for k in range(1, 11)))
    assert len(got) == 300 and hits >= 270
    assert [found[100, k][0] for k in range(1, 11)] == list(range(101, 111))
    assert vectors.nearest_neighbours(table.limit(0), table).count() == 0


def test_an_outlier_gets_all_its_neighbours(spark, monkeypatch):
    tree = vectors.Tree(np.array([[1.0, 1.0], [1.0, 1.0], [90.0, 1.0]]), [[1, 2], [], []])
    monkeypatch.setattr(vectors, "fit_tree", lambda points: tree)
    rows = [(i, [1 + i / 1000, 1.0]) for i in range(200)] + [(1000 + i, [90.0 + i, 1.0]) for i in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vectors.nearest_neighbours(table, table.where("vec_id <= 1000")).where("query_id = 1000").orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1001, 1002, *range(199, 191, -1)]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


@pytest.mark.parametrize(("n", "top"), [(0, 9), (1, 2**62), (5, 2**62), (900, 1000), (50000, 2**44)])
def test_elias_fano_finds_what_it_holds(n, top):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, top, n).astype(np.uint64))
    asked = np.concatenate([values, rng.integers(0, top, 500).astype(np.uint64)])
    place = {v: i for i, v in enumerate(values.tolist())}
    assert elias_fano.find(elias_fano.encode(values), asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_text_hashes_do_not_depend_on_neighbours():
    from tsforge.llm.text import text_hashes

    texts = ["é", None, "", "abc", "ab", "c"]
    assert text_hashes(pa.array(texts)).tolist() == [int(text_hashes(pa.array([t], pa.string()))[0]) for t in texts]

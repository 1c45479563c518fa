"""Curriculum, importance resampling and source divergence against plain restatements, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tsforge.llm import curriculum, divergence, importance
from tsforge.llm.ranking import number_rows

SCHEMA = "doc_id long, text string, lang string, source string, weight long, row string"
LONG_WORD = "x" * 70


def made_up_rows():
    """Prose with shared lines, odd characters, repeated rows, and null or missing values."""
    rng = random.Random(3)
    words = ["the", "Été", "l'eau", "7up", "漢字", "and", "Straße", LONG_WORD, "a_b", "ends."] + [f"w{i}" for i in range(30)]
    line = lambda: " ".join(rng.choices(words, k=rng.randint(0, 12)))
    shared = [line() for _ in range(5)]
    text = lambda: "\n".join(rng.choice([line(), rng.choice(shared)]) for _ in range(rng.randint(1, 9)))
    rows = [(i, text(), rng.choice(["en", "de"]), rng.choice(["s1", "s2", "s3", "s10", None]), 1, "r") for i in range(150)]
    rows += [(150, None, "en", "s1", 1, "r"), (151, "", None, "s1", 1, "r"), (152, " \n\t", "fr", "only", 1, "r"), (153, "word " * 3000, "en", "s2", 1, "r")]
    return rows + [rows[4], rows[4]]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_rows_are_numbered_in_order_over_partitions(spark):
    numbered = number_rows(spark.range(5000).repartition(7).withColumn("v", -F.col("id")), [F.col("v")], "n").collect()
    assert sorted((r.n, r.id) for r in numbered) == [(i + 1, 4999 - i) for i in range(5000)]


def capped_shares(sizes, weights, limit=3):
    """Share all words by weight; sources at their limit leave the rest to the others."""
    full = set()
    while True:
        free = [s for s in sizes if s not in full]
        rest = sum(sizes.values()) - limit * sum(sizes[s] for s in full)
        share = {s: rest * weights[s] / sum(weights[t] for t in free) for s in free}
        over = {s for s in free if share[s] > limit * sizes[s]}
        if not over:
            return share | {s: limit * sizes[s] for s in full}
        full |= over


def test_mix_meets_the_targets_of_every_source(docs, rows):
    passes = curriculum.training_passes(docs, curriculum.rotating_schedules(docs)).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    ranked = sorted(sizes, key=lambda s: (s is None, s))
    targets = capped_shares(sizes, {s: i % 3 + 1 for i, s in enumerate(ranked)})
    assert len(passes) == len(rows)
    taken = defaultdict(int)
    for r in passes:
        assert r.source_size == sizes[r.source] and r.taken <= 3 * r.size
        assert r.target == pytest.approx(targets[r.source])
        assert [p.position for p in r.passes] == sorted(p.position for p in r.passes)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_mix_follows_the_weights_over_time(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"))
    rising = [[(0.0, 0.0), (0.5, 1.0), (1.0, 2.0)], [(0.0, 2.0), (1.0, 0.0)]]
    order = curriculum.training_order(curriculum.training_passes(docs, curriculum.rotating_schedules(docs, rising))).collect()
    positions = [r.position for r in order]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    for at in (0.25, 0.5, 0.75):
        near = [r.source for r in order if abs(r.position - at) < 0.05]
        assert near.count("a") / len(near) == pytest.approx(at, abs=0.02)


def test_mix_of_no_documents_is_empty(docs):
    none = docs.where("false")
    assert curriculum.training_passes(none, curriculum.rotating_schedules(none)).count() == 0


def run_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_importance_equals_features_counted_text_by_text(spark, docs, rows):
    aims = ["The w1 w2\nw3 and", None, "été " + LONG_WORD + " " + LONG_WORD]
    target = spark.createDataFrame([(t,) for t in aims], "text string")
    corpus, wanted = Counter(), Counter()
    for r in rows:
        corpus.update(run_buckets(r[1])[1])
    for t in aims:
        wanted.update(run_buckets(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000))))
    expected = []
    for r in rows:
        n_words, buckets = run_buckets(r[1])
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{r[0]}".encode()).hexdigest()[:8], 16)
        expected.append((r[0], n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    found = importance.resample(docs, target).collect()
    assert sorted((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in found) == sorted(expected)
    able = sorted((-score, doc_id) for doc_id, n_words, _, _, score in expected if n_words >= 20)
    drawn = sorted((r["rank"], r.doc_id) for r in found if r["rank"])
    assert drawn == [(i + 1, doc_id) for i, (_, doc_id) in enumerate(able[: len(able) // 4])]


def test_importance_of_empty_tables(docs):
    assert importance.resample(docs.where("false"), docs).count() == 0
    assert importance.resample(docs, docs.where("false")).count() == docs.count()


def plain_divergences(rows, least=10, top=10):
    held, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(gap(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            terms = [(-gap(own[s][t], whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1))


def test_divergences_equal_exact_sums(docs, rows):
    assert sorted(map(tuple, divergence.source_divergences(docs).collect())) == sorted(plain_divergences(rows))


def test_stripes_that_spill_merge_to_the_same(spark, rows, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "HELD_COUNTS", 50)
    batches = [pa.record_batch({"lang": [r[2] or ""], "source": [r[3] or ""], "text": [r[1] or ""]}) for r in rows]
    spilled = pa.Table.from_batches(divergence.fold_documents(iter(batches))).sort_by([("lang", "ascending"), ("term", "ascending")])
    merged = pa.Table.from_batches(divergence.merge_stripes(iter(spilled.to_batches(7)))).to_pylist()
    assert len(spilled) > len(merged) == len({(r["lang"], r["term"]) for r in merged})
    one = next(r for r in merged if (r["lang"], r["term"]) == ("en", "word"))
    assert (one["documents"], one["sources"], one["counts"]) == (1, ["s2"], [3000])


def test_shares_are_exact_beyond_64_bits():
    count, total = np.array([9 * 10**14 + 1, 5]), np.int64(9 * 10**15 - 3)
    assert divergence.share(count, total).tolist() == [1 + 10**9 * int(c) // int(total) for c in count]


def test_divergences_of_no_documents(docs):
    assert divergence.source_divergences(docs.where("false")).count() == 0

"""The document operators against plain restatements, on texts made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tsforge.llm import bpe, neardup, ngram_lm, packing, quality, substrings, toxicity
from tsforge.session import scratch_path

WORDS = [a + b for a in ("ba", "ré", "tion", "ing", "K", "mo") for b in ("lo", "ter", "ñu", "s", "dge", "")]


def made_up_texts():
    """Unlike texts, exact and near copies, repetitive, empty and odd ones."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    texts = [prose(rng.randint(1, 160)) for _ in range(60)]
    for base in texts[:12]:
        words = base.split(" ")
        for _ in range(4):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(changed))
    passage = prose(60)
    texts += [prose(20) + passage + prose(20) for _ in range(8)]
    texts += ["In. " * 150, "same " * 70, prose(9000), texts[3], texts[3], "", None, " \n\t", "a", "a b", "漢字 é́ <|endoftext|> \x1c x", "\x00 ½²Σİ"]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (4, "another text under a used id"), (None, "a text without an id " * 12)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with columns whose names operators use themselves."""
    frame = spark.createDataFrame([(i, t, "en", "s", 0, 1, "x") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, key long, spans string")
    return frame.repartition(4)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_tokenizers_library(docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    got = Counter((r.doc_id, bytes(r.ids), r.decoded) for r in bpe.encode_texts(docs, path).collect())
    ids = [(i, plain.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert got == Counter((i, np.array(x, "<u4").tobytes(), plain.decode(x, skip_special_tokens=False)) for i, x in ids)


def test_packing_places_every_id_once_without_gaps(docs, rows):
    path = tokenizer_path("word_bpe_49k.json")
    plain, window = Tokenizer.from_file(path), 256
    pieces = packing.pack_documents(docs, path, window).collect()
    check_pieces(pieces, rows, plain, window)
    assert sum(p.length for p in pieces) > 0.99 * window * (max(p.sequence_id for p in pieces) + 1)


def test_equal_remainders_are_cut_to_fill_windows(spark):
    path, window = tokenizer_path("word_bpe_49k.json"), 256
    rows = [(i % 50, " ".join(["a", "b", str(i % 3)] * 50)) for i in range(90)] + [(None, "c " * 140), (None, None), (7, "d " * 700)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, window).collect()
    check_pieces(pieces, rows, Tokenizer.from_file(path), window)
    assert max(p.sequence_id for p in pieces) + 1 == -(-sum(p.length for p in pieces) // window)


def check_pieces(pieces, rows, plain, window):
    """All ids of each row lie in one piece each, and pieces follow each other without gaps in a sequence."""
    texts = defaultdict(list)
    for i, t in rows:
        texts[i].append(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4"))
    held = defaultdict(Counter)
    for p in pieces:
        fits = [k for k, ids in enumerate(texts[p.doc_id]) if len(ids) == p.doc_tokens and zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32]
        assert fits
        held[p.doc_id].update(range(p.start, p.start + p.length))
    for i, all_ids in texts.items():
        assert held[i] == Counter(k for ids in all_ids for k in range(len(ids)))
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= window


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = []
    for _, t in rows:
        w = words_of(lowered(t))
        sets.append(frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    ids = [i for i, _ in rows]
    smallest = lambda i: min((ids[j] for j in range(len(ids)) if root[j] == root[i] and ids[j] is not None), default=None)
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs).collect())
    assert got == Counter((ids[i], len(s), smallest(i)) for i, s in enumerate(sets))
    assert neardup.drop_near_duplicates(docs).columns == docs.columns


def test_corpus_keeps_one_of_copies_that_are_four_fifths_alike(spark):
    words = [f"word{i}" for i in range(98)]
    changed = [*words[:50], "other", *words[51:94], *(f"new{i}" for i in range(4))]
    texts = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(reversed(words)))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    a, b = ({tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for _, t in texts[:2])
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    assert sorted(r.doc_id for r in corpus_pipeline.near_duplicate_stage(spark, docs, "").collect()) == [1, 3]
    assert neardup.drop_near_duplicates(docs).count() == 3


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_find_nearly_all_pairs_of_the_least_similarity(percent):
    width = neardup.band_registers(percent)
    assert (1 - (percent / 100) ** width) ** (neardup.REGISTERS // width) <= 2e-5


@pytest.mark.parametrize("single_passages_from", [2000, 2])
def test_repeated_passages_equal_brute_force(docs, rows, monkeypatch, single_passages_from):
    monkeypatch.setattr(substrings, "GROUP_CONTEXTS", single_passages_from)
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    want = Counter()
    for (doc_id, _), b in zip(rows, data, strict=True):
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        want[doc_id, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept] += 1
    got = substrings.remove_repeats(docs)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) for r in got.collect()) == want
    assert substrings.drop_repeats(docs).count() == len(rows)


def test_quality_measures_equal_a_plain_count(docs, rows):
    want = Counter()
    for doc_id, text in rows:
        text = text or ""
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(map(tuple, quality.judge_quality(docs).select(columns).collect())) == want


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    word = lambda *numbers: "".join(chr(97 + int(d)) for n in numbers for d in f"{n:03}")
    body = lambda i, n: "\n".join(" ".join(word(i, j, k) for k in range(10)) for j in range(n))
    menu = "\n".join(f"menu entry {chr(97 + k)} of this site and its many other parts" for k in range(20))
    texts = [(i, f"{menu}\n{body(i, 6 if i < 2 else 60 + i)}") for i in range(12)]
    docs = spark.createDataFrame([(i, t, "host") for i, t in texts], "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(docs.withColumn("n_chars", F.lit(0)), max_documents=5).collect()}
    assert cleaned == {i: body(i, 60 + i) for i in range(2, 12)}


def test_pages_of_one_length_lose_their_menu_and_copies_keep_their_text(spark):
    line = lambda i, j: " ".join("".join(chr(97 + int(d)) for d in f"{i:03}{j:03}{k:03}") for k in range(40))
    menu = "\n".join(line(900, j) for j in range(4))
    pages = [(i, "pages", f"{menu}\n{line(i, 0)}\n{line(i, 1)}") for i in range(12)]
    edited = [(100 + i, "copies", line(800, 0) + "\n" + line(800, 1).replace(line(800, 1).split()[3 * i], f"edit{chr(97 + i)}")) for i in range(12)]
    equal = [(200 + i, "equal", f"{line(700, 0)}\n{line(700, 1)}") for i in range(12)]
    docs = spark.createDataFrame([*pages, *edited, *equal], "doc_id long, source string, text string").withColumn("n_chars", F.lit(0))
    assert quality.judge_quality(docs, max_documents=5).where("base_failed").count() == 0
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(docs, max_documents=5).collect()}
    assert cleaned == {i: text for i, _, text in [*edited, *equal]}


def test_toxic_documents_are_found_among_held_out_ones(spark):
    rng = random.Random(2)
    bad = ["stupid", "idiots", "wretched"]  # made-up abuse
    text = lambda toxic: " ".join(rng.choice(WORDS) for _ in range(80)) + "".join(f" {rng.choice(bad)}" for _ in range(4 * toxic))
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)] + [(900, None, None), (901, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(frame, frame.where("doc_id < 300 or doc_id >= 900").select("doc_id", "toxic"))
    scored = toxicity.score_severity(frame.withColumn("truth", F.col("toxic")), model).collect()
    assert all(r.toxic == bool(r.truth) for r in scored)
    assert list(model.thresholds) == sorted(model.thresholds)
    assert not toxicity.score_severity(frame, toxicity.fit_severity(frame, frame.where("toxic = 0"))).where("toxic").head(1)


def test_language_model_equals_a_plain_one(spark, docs, rows):
    tokens = [[*words_of(lowered(t)), None] for _, t in rows]
    counts = [Counter(tuple(w[i : i + n]) for w in tokens for i in range(len(w) - n + 1)) for n in (1, 2, 3)]
    total, kinds = counts[0].total(), len(counts[0])
    want = []
    for (doc_id, _), w in zip(rows, tokens, strict=True):
        score = 0.0
        for i in range(len(w)):
            p = (counts[0][(w[i],)] + 0.5) / (total + 0.5 * (kinds + 1))
            for n in (1, 2):
                if i >= n and (seen := counts[n - 1][tuple(w[i - n : i])]):
                    p = (counts[n][tuple(w[i - n : i + 1])] + ngram_lm.PRIOR * p) / (seen + ngram_lm.PRIOR)
            score += math.log10(p)
        want.append((doc_id if doc_id is not None else -1, len(w), score))
    model = ngram_lm.fit_ngrams(docs, scratch_path(spark, "test-ngrams"))
    got = ngram_lm.score_texts(docs.select("doc_id", "text"), model).collect()
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.score) for r in got)
    assert model.train_tokens == total and model.vocabulary == kinds
    for (a, n, x), (b, m, y) in zip(got, sorted(want), strict=True):
        assert (a, n) == (b, m) and math.isclose(x, y, rel_tol=2e-3, abs_tol=1e-3)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    results = [
        bpe.encode_texts(none, tokenizer_path("byte_bpe_50k.json")),
        packing.pack_documents(none, tokenizer_path("word_bpe_49k.json")),
        neardup.near_duplicates(none),
        substrings.remove_repeats(none),
        quality.judge_quality(none),
        toxicity.drop_toxic(none, labels),
        ngram_lm.score_texts(none, ngram_lm.fit_ngrams(none, scratch_path(spark, "test-ngrams"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_digest_of_an_untouched_text():
    kept, runs = substrings.remove_spans(b"abc", None)
    assert (hashlib.sha256(kept).hexdigest(), runs) == (hashlib.sha256(b"abc").hexdigest(), 0)


def test_a_missing_id_never_names_a_group(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(None, text), (8, text + " end"), (5, "start " + text)]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, 5, False), (5, 5, True), (8, 5, False)]


def test_word_ids_after_letters_that_normalisation_splits():
    path = tokenizer_path("word_bpe_49k.json")
    texts = [f"{a}{letter}{mark}" for a in ("", "प") for letter in ("\u095d", "İ", "é", "\ufb1d") for mark in ".,"]
    assert [ids.tolist() for ids in packing.load(path).encode(texts)] == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_long_words_are_merged_as_short_ones():
    encoder = bpe.load(tokenizer_path("byte_bpe_50k.json"))
    rng = random.Random(4)
    word = "".join(rng.choices("etaoinsé", k=3000))
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert encoder.encode([word])[0].tolist() == library.encode(word, add_special_tokens=False).ids
    assert encoder.merge_long(word[:90].encode()) == encoder.merge(word[:90].encode())


def test_scores_of_single_words_and_held_out_documents(spark, tmp_path):
    texts = ["A b b", "b c", None, "c c c d", "unseen b", "a"] * 4
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    train = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    tokens = lambda t: [*words_of(lowered(t)), None]
    counts = Counter(w for t in train for w in tokens(t))
    total = sum(counts.values())
    for r in ngram_lm.document_scores(spark, str(tmp_path)).collect():
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.held_out, r.train_tokens) == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1, total)
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own)) and r.base_score == pytest.approx(base)

"""An n-gram language model kept as a trie of Elias-Fano coded levels.

Words are numbered by the order of their hashes. An n-gram is its context's number
times the vocabulary size plus its last word's number, so each level is an
increasing sequence in which the continuations of a context are neighbours, and a
lookup is a successor search among them. Levels lie in files that tasks map into
memory; a level is cut into files by a hash of the n-gram, so that a frequent word or
context is spread evenly.

The probability of a word after a context is its share there plus the context's
spare weight times the probability after the shorter context. Shares and weights
are stored quantised; for single words the probabilities are exact.
"""

from __future__ import annotations

import json
import mmap
import os
import tempfile
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.llm import elias_fano
from tsforge.llm.text import lower_ascii, mix, prefix_hashes, slices, substring_hash, word_spans
from tsforge.session import materialize, scratch_path

ORDER = 3
#: Weight of the shorter context, in occurrences of the longer one.
PRIOR = 5.0
#: Text bytes whose n-grams one file of a level holds, about.
SHARD_BYTES = 24 << 20
#: Tokens whose n-grams a task counts before it passes them on.
COUNTED_TOKENS = 2_000_000
#: Tokens that are looked up together.
LOOKED_UP = 800_000
#: Steps per bit of the quantised probabilities.
STEPS = 2048

_END = np.uint64(0x5851F42D4C957F2D)  # stands for the hash of a text's end


class Level(NamedTuple):
    """Files of one level, in order, with the number of the first entry of each."""

    files: list[str]
    first: list[int]


class NgramModel(NamedTuple):
    folder: str
    levels: list[Level]
    train_tokens: int
    vocabulary: int


def quantise(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log2(p) * STEPS), 65535).astype(np.uint16)


def restore(code: np.ndarray) -> np.ndarray:
    return np.exp2(-code.astype(np.float64) / STEPS)


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Store arrays behind each other in a new file; returns its name."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    name, at, head = f"{uuid.uuid4().hex}.level", 0, {}
    for key, array in arrays.items():
        head[key] = (array.dtype.str, len(array), at)
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(head).encode().ljust(1024)
    with store.open_output_stream(f"{root}/{name}", compression=None) as out:
        out.write(head)
        for array in arrays.values():
            out.write(array.tobytes().ljust(-(-array.nbytes // 8) * 8, b"\0"))
    return name


def map_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Map a stored file into memory; one that is not on a mounted disk is copied to a temporary file first."""
    store, root = fs.FileSystem.from_uri(folder)
    if urlparse(folder).scheme in ("", "file"):
        with open(f"{root}/{name}", "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    else:
        with tempfile.TemporaryFile() as file, store.open_input_stream(f"{root}/{name}") as source:
            while block := source.read(1 << 20):
                file.write(block)
            file.flush()
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    head = json.loads(data[:1024])
    return {key: np.frombuffer(data, kind, n, 1024 + at) for key, (kind, n, at) in head.items()}


class Trie:
    """The mapped levels of a model."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.files = [[map_arrays(model.folder, f) for f in level.files] for level in model.levels]

    def look_up(self, level: int, keys: np.ndarray, payload: tuple[str, ...]) -> tuple[np.ndarray, ...]:
        """Number of each n-gram (-1 if unseen) and its stored values (0 if unseen)."""
        files, first = self.files[level], self.model.levels[level].first
        number, values = np.full(len(keys), -1, np.int64), [np.zeros(len(keys), np.int64) for _ in payload]
        keys, back = np.unique(keys, return_inverse=True)
        found, stored = np.full(len(keys), -1, np.int64), [np.zeros(len(keys), np.int64) for _ in payload]
        shard = shard_of(keys, len(files))
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(files) + 1))
        for k, arrays in enumerate(files):
            rows = order[cuts[k] : cuts[k + 1]]
            at = elias_fano.find(arrays, keys[rows])
            seen = at >= 0
            found[rows[seen]] = at[seen] + first[k]
            for column, name in zip(stored, payload, strict=True):
                column[rows[seen]] = arrays[name][at[seen]]
        number[:] = found[back]
        for column, unique in zip(values, stored, strict=True):
            column[:] = unique[back]
        return number, *values

    def contexts(self, words: np.ndarray, text: np.ndarray, levels: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each level in turn: number, share code and weight code of the n-gram that ends at each token."""
        number, count = self.look_up(0, words, ("count",))
        single = number
        yield number, count, quantise(PRIOR / (count + PRIOR)).astype(np.int64)
        for level in range(1, levels):
            keys = continuation_keys(number, single, text, self.model.vocabulary)
            known = np.flatnonzero(keys >= 0)
            number, share, weight = (np.full(len(words), fill, np.int64) for fill in (-1, 0, 0))
            number[known], share[known], weight[known] = self.look_up(level, keys[known].astype(np.uint64), ("share", "weight"))
            yield number, share, weight

    def log_probabilities(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, log10 probability as a single word and log10 model probability of each token."""
        spare, seen_context = None, None
        for level, (number, share, weight) in enumerate(self.contexts(words, text, len(self.model.levels))):
            if not level:
                count = share
                single = p = (count + 0.5) / (self.model.train_tokens + 0.5 * (self.model.vocabulary + 1))
            else:
                longer = np.where(number >= 0, restore(share), 0.0) + spare * p
                p = np.where(seen_context, longer, p)
            before = np.concatenate([[-1], number[:-1]])
            seen_context = (before >= 0) & np.concatenate([[False], text[1:] == text[:-1]])
            spare = restore(np.concatenate([[0], weight[:-1]]))
        return count, np.log10(single), np.log10(p)

    def occurrences(self, number: np.ndarray) -> np.ndarray:
        """How often the n-grams of the last level with these numbers occur."""
        level = len(self.files) - 1
        first = np.array(self.model.levels[level].first)
        file, out = np.searchsorted(first, number, "right") - 1, np.zeros(len(number))
        for k in np.unique(file).tolist():
            rows, arrays = np.flatnonzero(file == k), self.files[level][k]
            at = number[rows] - first[k]
            out[rows] = PRIOR / restore(arrays["weight"][at]) - PRIOR if level else arrays["count"][at]
        return out


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix(keys) % np.uint64(shards)).astype(np.int64)


def continuation_keys(context: np.ndarray, word: np.ndarray, text: np.ndarray, vocabulary: int) -> np.ndarray:
    """Key of each token after the context that ends before it, or -1 if either is unseen or another text's."""
    keys = np.full(len(word), -1, np.int64)
    known = np.flatnonzero((text[1:] == text[:-1]) & (context[:-1] >= 0) & (word[1:] >= 0)) + 1
    keys[known] = context[known - 1] * vocabulary + word[known]
    return keys


def token_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of whole texts: first row, number of texts, and hash and text of each token, ends included.

    A run has LOOKED_UP tokens or few more than that, so that every file of a model is searched seldom.
    """
    hashes, texts, size, row, rows = [], [], 0, 0, 0
    for _, data, offsets in slices(column):
        data, n = lower_ascii(data), len(offsets) - 1
        start, end, text = word_spans(data, offsets)
        place = np.searchsorted(text, np.arange(n), "right")
        hashes.append(np.insert(substring_hash(prefix_hashes(data), start, end), place, _END))
        texts.append(np.insert(text, place, np.arange(n)) + rows)
        size, rows = size + len(hashes[-1]), rows + n
        if size >= LOOKED_UP:
            yield row, rows, np.concatenate(hashes), np.concatenate(texts)
            hashes, texts, size, row, rows = [], [], 0, row + rows, 0
    if rows:
        yield row, rows, np.concatenate(hashes), np.concatenate(texts)


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Increasing keys as differences of as few bytes as they need, and their counts."""
    steps = np.diff(keys, prepend=np.uint64(0))
    width = max(1, -(-int(steps.max()).bit_length() // 8))
    return bytes([width]) + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes(), zlib.compress(counts.astype(np.uint32).tobytes(), 1)


def unpack_counts(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    width = keys[0]
    steps = np.zeros(((len(keys) - 1) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(keys, np.uint8, offset=1).reshape(-1, width)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64), np.frombuffer(zlib.decompress(counts), np.uint32)


def count_ngrams(texts: DataFrame, model: NgramModel | None, shards: int) -> DataFrame:
    """Packed counts of the n-grams one longer than `model` holds (single words without it), by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, size = Trie(model) if model else None, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            shard = shard_of(keys, shards)
            for k in np.unique(shard).tolist():
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (k, *pack_counts(keys[shard == k], counts[shard == k]))], ["shard", "keys", "counts"])

        for batch in batches:
            for _, _, words, text in token_hashes(batch.column(0)):
                if trie:
                    *_, (context, _, _) = levels = list(trie.contexts(words, text, len(model.levels)))
                    keys = continuation_keys(context, levels[0][0], text, model.vocabulary)
                    words = keys[keys >= 0].astype(np.uint64)
                held.append(words)
                size += len(words)
                if size > COUNTED_TOKENS:
                    yield from packed()
                    held, size = [], 0
        if size:
            yield from packed()

    return texts.select("text").mapInArrow(run, "shard long, keys binary, counts binary")


def build_level(counted: DataFrame, model: NgramModel | None, folder: str) -> DataFrame:
    """Write one file per shard of `counted`; returns their names, entries and occurrences."""

    def run(table: pa.Table) -> pa.Table:
        parts = [unpack_counts(*p) for p in zip(table["keys"].to_pylist(), table["counts"].to_pylist(), strict=True)]
        keys, counts = (np.concatenate([p[c] for p in parts]) for c in (0, 1))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        arrays = elias_fano.encode(keys)
        if model:
            context = (keys // np.uint64(model.vocabulary)).astype(np.int64)
            seen = Trie(model).occurrences(context)
            arrays |= {"share": quantise(counts / (seen + PRIOR)), "weight": quantise(PRIOR / (counts + PRIOR))}
        else:
            arrays["count"] = counts
        name = write_arrays(folder, arrays)
        return pa.table({"shard": table["shard"][:1], "file": [name], "entries": [len(keys)], "occurrences": [int(counts.sum())]})

    return materialize(counted.groupBy("shard").applyInArrow(run, "shard long, file string, entries long, occurrences long"))


def fit_ngrams(texts: DataFrame, folder: str, order: int = ORDER) -> NgramModel:
    """Count all n-grams of `texts` (text) up to `order` and store the trie under `folder`.

    A-Z is lower-cased, and every text closes with an end token. Null texts count as empty.
    """
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()["n"]
    shards, model = 1 + size // SHARD_BYTES, None
    for _ in range(order):
        if model and sum(entries) * model.vocabulary >= 1 << 63:
            raise OverflowError("n-gram numbers times vocabulary exceed 63 bits; use a lower order")
        files = build_level(count_ngrams(texts, model, shards), model, folder).orderBy("shard").collect()  # one row per file
        if not files:
            break
        written = {r["shard"]: r for r in files}
        if len(written) < shards:  # few n-grams: every shard needs a file
            empty = elias_fano.encode(np.empty(0, np.uint64)) | {k: np.empty(0, np.int64) for k in ("count", "share", "weight")}
            name = write_arrays(folder, empty)
            written = {k: written.get(k, {"file": name, "entries": 0, "occurrences": 0}) for k in range(shards)}
        entries = [written[k]["entries"] for k in range(shards)]
        level = Level([written[k]["file"] for k in range(shards)], [sum(entries[:k]) for k in range(shards)])
        if model is None:
            model = NgramModel(folder, [level], sum(written[k]["occurrences"] for k in range(shards)), sum(entries))
        else:
            model = model._replace(levels=[*model.levels, level])
    return model or NgramModel(folder, [], 0, 0)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each row of `docs` (text and any others) under the model.

    Adds `n_tokens` with the end token, `n_known`, `base_score` from single words alone
    and `score`, the log10 probability of the whole text. Null texts count as empty.
    """
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(model)
        for batch in batches:
            for row, n, words, text in token_hashes(batch.column("text")):
                count, single, full = trie.log_probabilities(words, text) if model.levels else (np.zeros(len(words)), *[np.zeros(len(words))] * 2)
                sums = [np.bincount(text, minlength=n), np.bincount(text, count > 0, n).astype(np.int64), np.bincount(text, single, n), np.bincount(text, full, n)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, n) for c in names), *map(pa.array, sums)], [*names, "n_tokens", "n_known", "base_score", "score"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return docs.select(*names, "text").mapInArrow(run, f"{fields}, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents under a model learnt from four fifths of them, told apart by a hash of their id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    model = fit_ngrams(docs.where("not held_out"), scratch_path(spark, "ngrams"))
    return score_texts(docs, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")

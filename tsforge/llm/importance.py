"""Importance resampling: draws the documents that look most like a target corpus.

Texts are bags of hashed word runs of one and two words. Much of a crawled corpus is repeated
lines, so texts are cut at newlines and each distinct line is measured once: its
features count as often as the line occurs, and its gain is looked up by every
document that holds it. Word pairs that straddle a newline belong to no
line; they are kept per document and added separately.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.llm.ranking import number_rows
from tsforge.llm.text import ALPHANUMERIC, lower_ascii, slices, word_spans
from tsforge.session import materialize

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Lines that make up more than one in this many of all lines are joined by broadcast; there are fewer than this.
OFTEN = 10_000
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]|[A-Z]"

# Checksums of many words at once: CRC-32 is linear, so the checksum of a joined text
# follows from its parts once the first is moved on by the length of the second.
_LONG = 64
_STEP = np.array([zlib.crc32(bytes([255 ^ i])) ^ 0xFF000000 for i in range(256)], np.uint32)


def _moves() -> np.ndarray:
    """For each length, byte place and byte value: the checksum moved on by that many zero bytes."""
    state = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    table = [state]
    for _ in range(_LONG):
        state = _STEP[state & 255] ^ (state >> 8)
        table.append(state)
    return np.array(table)


_MOVE = _moves()


def _crc_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    length = end - start
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    short = np.flatnonzero(length <= _LONG)
    for i in range(_LONG):
        short = short[length[short] > i]
        if not len(short):
            break
        crc[short] = _STEP[(crc[short] ^ data[start[short] + i]) & 255] ^ (crc[short] >> 8)
    crc ^= np.uint32(0xFFFFFFFF)
    for w in np.flatnonzero(length > _LONG).tolist():
        crc[w] = zlib.crc32(data[start[w] : end[w]])
    return crc


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """CRC-32 of the words and of the neighbouring pairs in each text.

    Returns text number and checksum of each word, then text number, checksum and
    whether a newline lies between, of each pair.
    """
    data = lower_ascii(data)
    start, end, text = word_spans(data, offsets, ALPHANUMERIC)
    word = _crc_words(data, start, end)
    first = np.flatnonzero(text[1:] == text[:-1])
    second = first + 1
    spaced = ~word[first]
    spaced = ~(_STEP[(spaced ^ 32) & 255] ^ (spaced >> 8))
    length = end[second] - start[second]
    at = np.minimum(length, _LONG)
    pair = word[second].copy()
    for place in range(4):
        pair ^= _MOVE[at, place, (spaced >> (8 * place)) & 255]
    for p in np.flatnonzero(length > _LONG).tolist():
        pair[p] = zlib.crc32(data[start[second[p]] : end[second[p]]], int(spaced[p]))
    newlines = np.concatenate([[0], np.cumsum(data == 10)])
    return text, word, text[first], pair, newlines[start[second]] > newlines[end[first]]


def _packed(groups: np.ndarray, buckets: np.ndarray, n: int) -> pa.Array:
    """The buckets of each of `n` groups as the bytes of 16-bit numbers."""
    order = np.argsort(groups, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(groups, minlength=n))]) * 2
    data = buckets[order].astype("<u2").tobytes()
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _measure(batches: Iterator[pa.RecordBatch], column: str, across: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """Replace the text `column` by its number of words and its features: those within lines, or the pairs `across` them."""
    for batch in batches:
        for first, data, offsets in slices(batch[column]):
            n = len(offsets) - 1
            text, word, pair_text, pair, broken = text_features(data, offsets)
            if across:
                groups, found = pair_text[broken], pair[broken]
            else:
                groups, found = np.concatenate([text, pair_text]), np.concatenate([word, pair])
            rows = batch.slice(first, n).drop_columns([column])
            words = pa.array(np.bincount(text, minlength=n).astype(np.int64))
            features = _packed(groups, found % np.uint32(buckets), n).cast(pa.binary())
            yield rows.append_column("n_words", words).append_column("features", features)


def _features(rows: DataFrame, column: str, across: bool, buckets: int) -> DataFrame:
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != column)
    return rows.mapInArrow(lambda batches: _measure(batches, column, across, buckets), f"{kept}, n_words long, features binary")


def _line_key(line: Column) -> Column:
    """128 bits that tell lines apart."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def _lines(text: str) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD))


def measured_lines(docs: DataFrame, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """The distinct lines of `docs` with their features, and the rows of `docs` with the keys of their lines.

    Lines: key, times, n_words, features. Rows: row, doc_id, keys, n_words, and as
    features the word pairs that cross a newline.
    """
    distinct = docs.select(F.explode(_lines("text")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    lines = _features(distinct.select(_line_key(F.col("line")).alias("key"), "times", "line"), "line", False, buckets)
    keys = F.transform(_lines("text"), _line_key)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(keys, F.array()).alias("keys"), "text")
    return materialize(lines), materialize(_features(rows, "text", True, buckets))


def _unpacked(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a column of features, and where each row's begin."""
    features = features.cast(pa.large_binary())
    _, offsets, data = features.buffers()
    offsets = np.frombuffer(offsets, np.int64)[features.offset : features.offset + len(features) + 1] // 2
    found = np.frombuffer(data, "<u2") if data is not None else np.empty(0, np.uint16)
    return found[offsets[0] : offsets[-1]], offsets - offsets[0]


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in `rows` (times, features)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found, offsets = _unpacked(batch["features"])
            times = np.repeat(batch["times"].to_numpy(), np.diff(offsets))
            total += np.bincount(found, times, buckets).astype(np.int64)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, np.int64)
    # One row per bucket, whatever the size of the corpus.
    for bucket, n in rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in `target` to that in `corpus`, rounded down."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(n)) / ((corpus + 1.0) * (target.sum() + float(n)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _gains(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace the column `features` by their summed `gain`."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, offsets = _unpacked(batch["features"])
            total = np.concatenate([[0], np.cumsum(gains[found])])
            yield batch.drop_columns(["features"]).append_column("gain", pa.array(total[offsets[1:]] - total[offsets[:-1]]))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "features")
    return rows.mapInArrow(add, f"{kept}, gain long")


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """How much each row of `docs` (doc_id, text) resembles the texts of `target`.

    Returns row, doc_id, n_words, n_features and `weight`, the mean gain of the row's features.
    Texts without words, null among them, have no features and weigh 0.
    Repeated rows are rows of their own; an empty `target` favours rare features.
    """
    lines, rows = measured_lines(docs, buckets)
    aims, _rows = measured_lines(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets)
    counted = lambda a, b: bucket_counts(a.select("times", "features").union(b.select(F.lit(1).cast("long"), "features")), buckets)
    gains = bucket_gains(counted(lines, rows), counted(aims, _rows))

    gained = materialize(_gains(lines.select("key", "times", "features"), gains))
    total = gained.agg(F.sum("times")).first()[0] or 0
    often = F.broadcast(gained.where(F.col("times") * OFTEN > total).select("key", "gain"))
    seldom = gained.where(F.col("times") * OFTEN <= total).select("key", "gain")
    held = rows.select("row", F.explode("keys").alias("key"))
    found = held.join(often, "key").select("row", "gain").union(held.join(often, "key", "left_anti").join(seldom, "key").select("row", "gain"))

    across = _gains(rows.select("row", "doc_id", "n_words", "features"), gains)
    parts = across.unionByName(found, allowMissingColumns=True)
    summed = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("gain").alias("gain"))
    n_features = F.greatest(2 * F.col("n_words") - 1, F.lit(0))
    # Whole numbers divided with a remainder that is never negative: this rounds down.
    weight = F.expr("if(n_features = 0, 0L, (gain - pmod(gain, n_features)) div n_features)")
    return summed.withColumn("n_features", n_features).withColumn("weight", weight).drop("gain")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw `percent` of the rows of `docs` with at least `min_words` words, in proportion to their importance.

    A random term drawn from `seed` and the doc_id is added to each weight, and the highest
    scores win. Adds `score` and `rank`, null for rows that are not drawn, to `importance_weights`.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = importance_weights(docs, target).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = materialize(scored.withColumn("long_enough", F.col("n_words") >= min_words))
    drawn = scored.where("long_enough").count() * percent // 100
    order = [F.col("long_enough").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")]
    ranked = number_rows(scored, order, "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("long_enough")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for the benchmark texts, and the quarter drawn by it."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank", "n_words")

"""Near-duplicate documents by HyperMinHash.

A document is the set of its five-word shingles. Each of its registers keeps, for
one hash function, the smallest shingle hash as its count of leading zeros and
ten further bits. Documents whose registers agree throughout one band are
candidates. Groups that candidates chain together are then searched whole, in
blocks: a collision-corrected estimate from the registers picks the pairs, and
the full sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.llm.components import connected_components
from tsforge.llm.text import lower_ascii, mix, prefix_hashes, slices, substring_hash, word_spans
from tsforge.session import materialize

SHINGLE_WORDS = 5
#: Least share of common shingles of linked documents, in percent.
MIN_SIMILARITY = 85
REGISTERS = 224
#: Greatest chance that a pair of the least similarity shares no band.
MAX_MISSED = 2e-5
MANTISSA_BITS = 10
#: Documents of a candidate group that one task compares with as many others.
BLOCK = 512

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)
_ORDER = [np.uint64(pow(0xE7037ED1A0B428DB, k, 1 << 64)) for k in range(SHINGLE_WORDS)]


def band_registers(percent: int) -> int:
    """Registers per band: as many as still find nearly all pairs of this similarity.

    At 85 % these are 32 bands of 7, which miss 4 pairs in a million; at 80 %, 37 of 6, which miss 13.
    """
    fits = (n for n in range(REGISTERS, 1, -1) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MAX_MISSED)
    return next(fits, 1)


def estimate_margin(percent: int) -> float:
    """Six standard deviations of the estimate at this similarity."""
    return 6 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text of one to four words has one shingle, all its words; without words it has none.
    """
    for _, data, offsets in slices(column):
        data = lower_ascii(data)
        start, end, text = word_spans(data, offsets)
        words = substring_hash(prefix_hashes(data), start, end)
        first = np.searchsorted(text, np.arange(len(offsets)))
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        windows = mix(sum((words[k : k + n] * _ORDER[k] for k in range(SHINGLE_WORDS)), np.zeros(n, np.uint64)))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(windows[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix((words[a:b] * _ORDER[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa bits of the smallest hash under each function."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (_SEEDS[:, None] * shingles[at : at + 1024]).min(axis=1), out=least)
    fraction, exponent = np.frexp(np.maximum(least, 1).astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return (np.clip(64 - exponent, 0, 63).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def band_keys(codes: np.ndarray, width: int) -> np.ndarray:
    bands = REGISTERS // width
    rows = codes[: bands * width].reshape(bands, width).astype(np.uint64)
    keys = np.arange(bands, dtype=np.uint64)
    for k in range(width):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k] + np.uint64(1))
    return keys.view(np.int64)


def estimate(codes: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Similarity of one document with others, corrected for registers that agree by chance."""
    agree = (others == codes).mean(axis=1)
    chance = 0.1699 * 4 * size * sizes / (size + sizes) ** 2.0 / (1 << MANTISSA_BITS)
    return (agree - chance) / (1 - chance)


def sketch(docs: DataFrame, percent: int) -> DataFrame:
    """One row per row of `docs` (doc_id, key, text): key, shingle count and band keys."""
    width = band_registers(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), band_keys(registers(s), width) if len(s) else None) for s in shingle_sets(batch.column(2))]
            counts, bands = pa.array([n for n, _ in sets], pa.int64()), pa.array([b for _, b in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], counts, bands], ["doc_id", "key", "n_shingles", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "key", "text").mapInArrow(run, f"doc_id {kind}, key binary, n_shingles long, bands array<long>")


def shingled(docs: DataFrame) -> DataFrame:
    """Replace `text` by the packed shingle set and registers."""
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, texts = 0, batch.column("text")
            while row < len(texts):  # a set may be eight times as long as its text
                part = texts.slice(row, 256)
                sets = list(shingle_sets(part))
                packed = [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([registers(s).tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(row, len(part)) for c in names] + packed, [*names, "shingles", "codes"])
                row += len(part)

    fields = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in names)
    return docs.select(*names, "text").mapInArrow(run, f"{fields}, shingles binary, codes binary")


def confirm_links(percent: int, keys: list[bytes], side: np.ndarray, sets: list[np.ndarray], codes: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Links that join all documents whose sets are similar enough.

    Pairs are formed between the two sides, or within the group if it has one side.
    Pairs already joined through others are not tested again.
    """
    sizes = np.array([len(s) for s in sets])
    local = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    root, two = np.arange(len(keys)), side.min() != side.max()
    marked = np.zeros(int(local.max()) + 1, bool)
    for i in range(len(keys)):
        open_ = (root != root[i]) & (side != side[i] if two else np.arange(len(keys)) < i)
        at = np.flatnonzero(open_)
        if two and side[i]:
            continue
        at = at[estimate(codes[i], codes[at], sizes[i], sizes[at]) >= percent / 100 - estimate_margin(percent)] if len(at) else at
        if not len(at):
            continue
        mine = local[ends[i] - sizes[i] : ends[i]]
        marked[mine] = True
        for j in at.tolist():
            if root[j] != root[i]:
                shared = int(np.count_nonzero(marked[local[ends[j] - sizes[j] : ends[j]]]))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    yield keys[i], keys[j]
                    root[root == root[j]] = root[i]
        marked[mine] = False


def similar_links(members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) among `members` (task, group, side, key, shingles, codes)."""

    def run(table: pa.Table) -> pa.Table:
        found = []
        group = np.array(table["group"].to_pylist(), object)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(group[order][1:] != group[order][:-1]) + 1
        for rows in np.split(order, cuts):
            part = table.take(rows)
            sets = [np.frombuffer(s, np.uint64) for s in part["shingles"].to_pylist()]
            codes = np.frombuffer(b"".join(part["codes"].to_pylist()), np.uint16).reshape(len(sets), -1)
            found += confirm_links(percent, part["key"].to_pylist(), part["side"].to_numpy(), sets, codes)
        return pa.table([pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)], ["a", "b"])

    return members.groupBy("task").applyInArrow(run, "a binary, b binary")


def _text_key() -> Column:
    return F.unhex(F.md5(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))


def near_duplicates(docs: DataFrame, percent: int = MIN_SIMILARITY) -> DataFrame:
    """Group documents (doc_id, text) that are linked by near-equal shingle sets.

    Two documents are linked if their sets' intersection is at least `percent` of
    their union. Returns each row's doc_id, `text_key` (a digest of its text),
    `n_shingles`, `component_id` (the smallest doc_id reachable over links) and
    `kept` (true where it is the row's own).
    Null, empty and word-free texts have no shingles and stay alone. Rows that
    repeat a doc_id with other text are documents of their own.
    """
    none = F.lit((1 << 63) - 1).cast("long")  # stands for a null id, which names a group only if no other does
    keyed = docs.select(F.coalesce("doc_id", none).alias("doc_id"), "text", _text_key().alias("key"))
    sketches = materialize(sketch(keyed, percent))
    worded = sketches.where("n_shingles > 0")
    distinct = worded.groupBy("key").agg(F.first("bands").alias("bands"), F.min("doc_id").alias("doc_id"))

    buckets = distinct.select("key", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("key").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = buckets.join(shared, "band").select(F.col("key").alias("a"), "b").where("a != b")
    groups = connected_components(candidates).withColumnRenamed("component", "group")

    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    shares = F.lit(max(1, groups.count() // BLOCK))
    members = groups.withColumnRenamed("node", "key").join(sizes, "group").withColumn("blocks", blocks)
    members = members.withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    members = members.join(worded.groupBy("key").agg(F.min("doc_id").alias("doc_id")), "key").drop("n")
    full = shingled(keyed.join(members, ["doc_id", "key"]))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = full.withColumn("other", other).select(
        "key", "shingles", "codes", "group",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), shares).cast("string"))
        .otherwise(F.concat_ws("-", F.hex("group"), F.least("block", "other"), F.greatest("block", "other"))).alias("task"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
    )
    links = materialize(similar_links(pairs, percent))

    classes = connected_components(links).withColumnRenamed("node", "key")
    grouped = worded.select("doc_id", "key", "n_shingles").join(classes, "key", "left").withColumn("class", F.coalesce("component", "key"))
    smallest = grouped.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    alone = sketches.where("n_shingles = 0").select("doc_id", "key", "n_shingles", F.col("doc_id").alias("component_id"))
    linked = grouped.join(smallest, "class").select("doc_id", "key", "n_shingles", "component_id")
    both = linked.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))
    both = both.withColumns({c: F.nullif(F.col(c), none) for c in ("doc_id", "component_id")})
    return both.withColumnRenamed("key", "text_key")


def drop_near_duplicates(docs: DataFrame, percent: int = MIN_SIMILARITY) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id; columns as before."""
    kept = near_duplicates(docs, percent).where("kept").select(F.coalesce("doc_id", F.lit(-1)).alias("__id"), F.col("text_key").alias("__key")).distinct()
    keyed = docs.select("*", F.coalesce("doc_id", F.lit(-1)).alias("__id"), _text_key().alias("__key"))
    return keyed.join(kept, ["__id", "__key"]).dropDuplicates(["__id", "__key"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose five-word shingle sets are at least 85 % alike."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")

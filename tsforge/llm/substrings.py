"""Removal of long passages that occur more than once in a corpus.

The corpus is parsed into phrases in the manner of prefix-free parsing: the least
rolling hash in a neighbourhood triggers a phrase, so equal passages are cut alike
wherever they stand. The phrases form a dictionary, and each occurrence has a
context, the bytes that hold every passage around it. A passage holds at least one
whole phrase, therefore

- phrases that occur once rule out all passages around them,
- contexts that occur twice settle all passages inside them,
- only the rest, the edges of repeated text, is compared passage by passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.llm.text import mix, prefix_hashes, slices, substring_hash
from tsforge.session import materialize

#: Bytes of a passage that must occur twice.
PASSAGE = 200
#: A trigger is found in every run of this many bytes.
REACH = 137
PHRASE = PASSAGE - REACH + 1
TRIGGER = 24
#: A phrase's contexts are compared in one task up to this number, which takes some 200 MB;
#: those of a more frequent phrase by single passages, which spread over all tasks.
GROUP_CONTEXTS = 50_000


def parse_phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first and last passage start, phrase hash and context hash of each phrase occurrence."""
    starts = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= PASSAGE
    np.add.at(starts, offsets[:-1][long], 1)
    np.add.at(starts, offsets[1:][long] - PASSAGE + 1, -1)
    at = np.flatnonzero(np.cumsum(starts)[:-1] > 0)
    if not len(at):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    prefix = prefix_hashes(data)
    place = np.arange(len(data) - TRIGGER + 1)
    # Hash in the upper half, place in the lower: the minimum tells where it stands.
    least = substring_hash(prefix, place, place + TRIGGER) >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64)
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    trigger = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (at[1:] != at[:-1] + 1)
    first, trigger = at[new], trigger[new]
    last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
    text = np.searchsorted(offsets, first, "right") - 1
    return text, first - offsets[text], last - offsets[text], substring_hash(prefix, trigger, trigger + PHRASE), substring_hash(prefix, first, last + PASSAGE)


def _join_runs(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join passage ranges of a text that touch or overlap once covered; all sorted."""
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (first[1:] > last[:-1] + PASSAGE)
    at = np.flatnonzero(new)
    return text[at], first[at], last[np.append(at[1:], len(text)) - 1] if len(at) else last


def phrase_table(docs: DataFrame) -> DataFrame:
    """The phrase occurrences of `docs` (doc_id, text_key, text).

    Occurrences that agree in context are pre-aggregated within each run of texts: one
    stands for all and has their number as `times`; the others are settled at once, and
    come as joined ranges with times 0 and a phrase number of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(2)):
                text, first, last, phrase, context = parse_phrases(data, offsets)
                _, one, times = np.unique(context, return_index=True, return_counts=True)
                others = np.ones(len(text), bool)
                others[one] = False
                joined = _join_runs(text[others], first[others], last[others])
                own = mix(context[others][: len(joined[0])] + joined[1].astype(np.uint64))
                text, first, last = (np.concatenate([x[one], y]) for x, y in zip((text, first, last), joined, strict=True))
                phrase, context = np.concatenate([phrase[one], own]), np.concatenate([context[one], own])
                times = np.concatenate([times, np.zeros(len(own), np.int64)])
                rows = pa.array(row + text)
                numbers = [pa.array(first.astype(np.int32)), pa.array((last - first).astype(np.int32)), pa.array(phrase.view(np.int64)), pa.array(context.view(np.int64)), pa.array(times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *numbers], ["doc_id", "text_key", "first", "more", "phrase", "context", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text_key", "text").mapInArrow(run, f"doc_id {kind}, text_key long, first int, more int, phrase long, context long, times int")


def _open_passages(texts: DataFrame, single: bool) -> DataFrame:
    """The text around open phrases (`single` false), or hashes of its single passages."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = batch.column("text")[row].as_py().encode()
                phrases = [p for p in batch.column("phrases")[row].as_py() if p["single"] == single]
                if not phrases:
                    continue
                columns = [np.array([p[c] for p in phrases]) for c in ("phrase", "first", "more", "settled")]
                phrase, first, more, settled = columns
                if single:
                    first, settled = ragged(first, more + 1), np.repeat(settled, more + 1)
                    more = np.zeros(len(first), np.int64)
                    phrase = substring_hash(prefix_hashes(np.frombuffer(data, np.uint8)), first, first + PASSAGE).view(np.int64)
                    around = pa.nulls(len(first), pa.binary())
                else:
                    around = pa.array([data[a : a + m + PASSAGE] for a, m in zip(first.tolist(), more.tolist(), strict=True)], pa.binary())
                same = pa.array(np.full(len(first), row))
                numbers = [pa.array(phrase), pa.array(first.astype(np.int32)), pa.array(settled.astype(bool)), around]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(same), batch.column("text_key").take(same), *numbers], ["doc_id", "text_key", "key", "first", "settled", "around"])

    return texts.mapInArrow(run, f"doc_id {kind}, text_key long, key long, first int, settled boolean, around binary")


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for `size` numbers each, one after the other."""
    ends = np.cumsum(size)
    return np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


def _contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which `values` are in the sorted `among`."""
    out = np.zeros(len(values), bool)
    for at in range(0, len(values) if len(among) else 0, 1 << 20):
        part = values[at : at + (1 << 20)]
        out[at : at + len(part)] = among[np.minimum(np.searchsorted(among, part), len(among) - 1)] == part
    return out


def _compare_contexts(around: DataFrame) -> DataFrame:
    """Spans of the passages that two contexts of one phrase share."""
    kind = around.schema["doc_id"].dataType.simpleString()

    def compare(rows: pa.Table) -> pa.Table:
        hashes, count = [], []
        for _, data, offsets in slices(rows["around"]):
            held = np.diff(offsets) - PASSAGE + 1
            at = ragged(offsets[:-1], held)
            hashes.append(substring_hash(prefix_hashes(data), at, at + PASSAGE))
            count.append(held)
        hashes, count = np.concatenate(hashes), np.concatenate(count)
        ordered = np.sort(hashes)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        hit = np.flatnonzero(_contained(hashes, twice))
        ends = np.cumsum(count)
        owner = np.searchsorted(ends, hit, "right")
        open_ = ~rows["settled"].to_numpy()[owner]
        hit, owner = hit[open_], owner[open_]
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hit))[: len(first)] - 1
        where = owner[first]
        start = rows["first"].to_numpy()[where] + hit[first] - (ends - count)[where]
        end = start + hit[last] - hit[first] + PASSAGE
        ids = pa.array(where)
        return pa.table([rows["doc_id"].take(ids), rows["text_key"].take(ids), pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "text_key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            keys = rows["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last phrase may go on
            held = rows.slice(whole)
            if whole:
                yield from compare(rows.slice(0, whole)).to_batches()
        if held:
            yield from compare(held).to_batches()

    ordered = around.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, f"doc_id {kind}, text_key long, start long, end long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans of `docs` (doc_id, text_key, text) covered by passages that also start elsewhere.

    One row per document that has any: `spans`, which may touch or overlap.
    """
    alike, same = Window.partitionBy("phrase"), Window.partitionBy("phrase", "context")
    counted = phrase_table(docs).withColumns({
        "n": F.count("*").over(alike),
        "mixed": F.min("context").over(alike) != F.max("context").over(alike),
        "settled": (F.sum("times").over(same) > 1) | (F.col("times") == 0),
        "copy": F.row_number().over(same.orderBy("doc_id", "text_key", "first")),
    })
    found = materialize(counted.where("mixed or settled").drop("context", "times"))

    open_ = found.where("mixed and copy = 1").withColumn("single", F.col("n") > GROUP_CONTEXTS)
    by_text = open_.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("phrase", "first", "more", "settled", "single")).alias("phrases"))
    texts = docs.join(by_text, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "phrases")
    passages = _open_passages(texts, single=True).drop("around")
    twice = passages.groupBy("key").count().where("count > 1").select("key")
    singles = passages.where("not settled").join(twice, "key").select("doc_id", "text_key", F.col("first").cast("long").alias("start"), (F.col("first") + PASSAGE).cast("long").alias("end"))
    settled = found.where("settled").select("doc_id", "text_key", F.col("first").cast("long").alias("start"), (F.col("first") + F.col("more") + PASSAGE).cast("long").alias("end"))
    spans = settled.unionByName(_compare_contexts(_open_passages(texts, single=False))).unionByName(singles)
    return spans.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_spans(data: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside of `spans` (sorted by start), and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    stop = -1
    for span in spans or ():
        if span["start"] > stop:
            kept.append(data[at : span["start"]])
            runs += 1
        stop = at = max(stop, span["end"])
    kept.append(data[at:])
    return b"".join(kept), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text every byte of passages of PASSAGE bytes that start anywhere else too.

    Adds to the columns of `docs` (doc_id, text and others): `kept_text`, binary since
    a cut may fall inside a character, `n_bytes`, `n_removed` and `n_spans`. Passages are
    judged on the texts as given, within one text too, and never cross texts. Null
    texts count as empty. Repeated rows are repeats of each other.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows are known by id and text; a null id counts as -1 here.
    keyed = docs.withColumns({"__id": F.coalesce("doc_id", F.lit(-1)), "__text": text, "__key": F.xxhash64(text)})
    spans = repeated_spans(keyed.select(F.col("__id").alias("doc_id"), F.col("__key").alias("text_key"), F.col("__text").alias("text")))
    spans = spans.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("spans").alias("__spans"))
    joined = keyed.join(spans, ["__id", "__key"], "left").select(*docs.columns, "__text", "__spans")
    names = docs.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [t.encode() for t in part.column("__text").to_pylist()]
                cut = [remove_spans(t, s) for t, s in zip(texts, part.column("__spans").to_pylist(), strict=True)]
                sizes = [(len(t), len(t) - len(k)) for t, (k, _) in zip(texts, cut, strict=True)]
                new = [pa.array([k for k, _ in cut], pa.binary()), *(pa.array([s[i] for s in sizes], pa.int64()) for i in (0, 1)), pa.array([r for _, r in cut], pa.int64())]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], *new], [*names, "kept_text", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(run, f"{fields}, kept_text binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur elsewhere are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut out of `text`; all rows and columns stay, `n_chars` follows.

    Bytes of a character that a cut has split are dropped with it.
    """
    cut, names = remove_repeats(docs), docs.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            texts = [t.decode("utf-8", "ignore") for t in batch.column("kept_text").to_pylist()]
            columns = batch.columns[: len(names)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return cut.mapInArrow(decode, docs.schema).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)

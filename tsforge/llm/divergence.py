"""Audit of how far the sources of a corpus diverge in their vocabulary.

Each task folds whole documents into stripes: for a term, the number of documents that
hold it and its occurrences per source. When a task holds many, it merges its
stripes, and hands them on if they are still many. Stripes of one term are
merged after a sort by term, and each merged stripe adds its part to the divergence of every pair of sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.llm.text import lower_ascii, slices, word_spans
from tsforge.session import materialize

#: A term must occur in this many documents of a language.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Counts that a task holds before it merges them, and hands them on if half as many are left.
HELD_COUNTS = 1_000_000
#: Term and source cells that are compared at once.
CELLS = 1 << 18
_LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])

STRIPE = "lang string, term string, documents long, sources array<string>, counts array<long>"
_STRIPE_TYPE = pa.schema(
    [("lang", pa.string()), ("term", pa.string()), ("documents", pa.int64()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]
)
_COUNT_KEYS = ["lang", "term", "source"]


def _sum_counts(counts: pa.Table) -> pa.Table:
    """Merge rows of one language, term and source."""
    merged = counts.group_by(_COUNT_KEYS).aggregate([("documents", "sum"), ("count", "sum")])
    return merged.rename_columns([*_COUNT_KEYS, "documents", "count"])


def _stripes(counts: pa.Table) -> pa.Table:
    """One row per language and term, from merged counts."""
    rows = counts.group_by(["lang", "term"], use_threads=False).aggregate([("documents", "sum"), ("source", "list"), ("count", "list")])
    return rows.rename_columns(_STRIPE_TYPE.names).cast(_STRIPE_TYPE)


def _count_terms(texts: pa.Array, lang: pa.Array, source: pa.Array) -> Iterator[pa.Table]:
    """Terms of whole texts with their documents and occurrences, summed over some MB of text at a time."""
    for first, data, offsets in slices(texts):
        data = lower_ascii(data)
        start, end, text = word_spans(data, offsets, _LETTERS)
        if not len(start):
            continue
        # With all other bytes removed, the words lie end to end.
        ends = np.concatenate([[0], np.cumsum(end - start)])
        joined = pa.py_buffer(data[_LETTERS[data]].tobytes())
        words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), joined).dictionary_encode()
        pairs, times = np.unique(text << 32 | words.indices.to_numpy().astype(np.int64), return_counts=True)
        row = pa.array(first + (pairs >> 32))
        term = words.dictionary.take(pa.array(pairs & 0xFFFFFFFF)).cast(pa.string())
        ones = np.ones(len(pairs), np.int64)
        columns = {"lang": lang.take(row), "term": term, "source": source.take(row), "documents": ones, "count": times}
        yield _sum_counts(pa.table(columns))


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of a task's documents (lang, source, text)."""
    held, size = [], 0
    for batch in batches:
        for counts in _count_terms(batch["text"], batch["lang"], batch["source"]):
            held.append(counts)
            size += len(counts)
            if size > HELD_COUNTS:
                held = [_sum_counts(pa.concat_tables(held))]
                size = len(held[0])
                if size > HELD_COUNTS // 2:
                    yield from _stripes(held[0]).to_batches(10_000)
                    held, size = [], 0
    if held:
        yield from _stripes(_sum_counts(pa.concat_tables(held))).to_batches(10_000)


def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring stripes of one language and term; the last one waits for the next batch."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]).cast(_STRIPE_TYPE)
        if waiting is not None:
            rows = pa.concat_tables([waiting, rows])
        of = pc.list_parent_indices(rows["sources"].combine_chunks())
        counts = rows.select(["lang", "term"]).take(of)
        counts = counts.append_column("source", pc.list_flatten(rows["sources"])).append_column("count", pc.list_flatten(rows["counts"]))
        # The documents of a stripe are carried by the first of its sources.
        heads = np.diff(of.to_numpy(), prepend=-1) > 0
        documents = np.where(heads, rows["documents"].to_numpy()[of.to_numpy()], 0)
        merged = _stripes(_sum_counts(counts.append_column("documents", pa.array(documents))))
        last = pc.and_(pc.equal(merged["lang"], rows["lang"][-1]), pc.equal(merged["term"], rows["term"][-1]))
        yield from merged.filter(pc.invert(last)).to_batches()
        waiting = merged.filter(last)
    if waiting is not None:
        yield from waiting.to_batches()


def term_stripes(docs: DataFrame) -> DataFrame:
    """One stripe per language and term of `docs` (lang, source, text): documents, sources and their counts."""
    folded = docs.select("lang", "source", "text").mapInArrow(fold_documents, STRIPE)
    return folded.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge_stripes, STRIPE)


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total) in whole numbers, for totals up to 9 * 10^15."""
    out, rest = np.zeros_like(count), count
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest = rest % total
    return out + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _Language:
    """Sums over a language's terms, and the leading terms of each source."""

    def __init__(self, sources: list[str], totals: list[int], terms: int):
        self.sources = pa.array(sources, pa.string())
        self.totals = np.array(totals, np.int64) + 2 * terms
        self.total = np.int64(sum(totals) + 2 * terms)
        self.pairs = np.zeros((len(sources), len(sources)), np.int64)
        self.leading: list[list[tuple[int, bytes, str]]] = [[] for _ in sources]

    def add(self, stripes: pa.Table, top: int) -> None:
        rows = max(1, CELLS // len(self.sources))
        for at in range(0, len(stripes), rows):
            part = stripes.slice(at, rows).combine_chunks()
            lists = part["sources"].combine_chunks()
            counts = np.zeros((len(part), len(self.sources)), np.int64)
            column = pc.index_in(pc.list_flatten(lists), self.sources).to_numpy()
            counts[pc.list_parent_indices(lists).to_numpy(), column] = pc.list_flatten(part["counts"]).to_numpy()
            p = share(counts + 2, self.totals)
            for k in range(len(self.sources)):
                self.pairs[k] += gap(p, p[:, k : k + 1]).sum(axis=0)
            q = share(counts.sum(axis=1) + 2, self.total)[:, None]
            above = np.where((counts > 0) & (p > q), gap(p, q), -1)
            for k in range(len(self.sources)):
                self._lead(k, above[:, k], part["term"], top)

    def _lead(self, k: int, values: np.ndarray, terms: pa.ChunkedArray, top: int) -> None:
        # All terms that tie with the last of the leading ones stay in the running.
        least = np.partition(values, -top)[-top] if len(values) > top else 0
        if len(self.leading[k]) == top:
            least = max(least, -self.leading[k][-1][0])
        found = [(-int(values[i]), terms[i].as_py()) for i in np.flatnonzero(values >= max(least, 0)).tolist()]
        ranked = self.leading[k] + [(v, t.encode(), t) for v, t in found]
        self.leading[k] = sorted(ranked)[:top]


def _diverge(batches: Iterator[pa.RecordBatch], languages: dict[str, tuple], top: int) -> Iterator[pa.RecordBatch]:
    """Partial results (lang, source, part, item, value) of a task's stripes."""
    sums: dict[str, _Language] = {}
    for batch in batches:
        stripes = pa.Table.from_batches([batch])
        for lang in pc.unique(batch["lang"]).to_pylist():
            if lang not in sums:
                sums[lang] = _Language(*languages[lang])
            sums[lang].add(stripes.filter(pc.equal(stripes["lang"], lang)), top)
    for lang, one in sums.items():
        names = one.sources.to_pylist()
        rows = [(lang, a, "pair", b, int(one.pairs[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
        rows += [(lang, a, "term", term, -value) for i, a in enumerate(names) for value, _, term in one.leading[i]]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "part", "item", "value"), r, strict=True)) for r in rows], _PART_TYPE)


_PART_TYPE = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def source_divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of `docs` (lang, source, text) is from the others of its language, and by which terms.

    Returns (lang, source, part, item, value, rank). Part `pair` has a row for each other source, part
    `term` the `top` terms that the source uses more than its language does; both by falling value.
    Null counts as an empty text or name. A source without terms still has its pairs; a
    language without kept terms has pairs of value 0. Repeated rows count as documents of their own.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = materialize(term_stripes(named).where(F.col("documents") >= min_documents))
    each = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("one"))
    totals = each.groupBy("lang", F.col("one.sources").alias("source")).agg(F.sum("one.counts").alias("total"))
    groups = materialize(named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left"))
    # The result holds every pair of a language's sources, so the sources themselves are few beside it.
    terms = dict(stripes.groupBy("lang").count().collect())
    languages: dict[str, tuple] = {}
    for lang, source, total in groups.orderBy("lang", "source").collect():
        sources, sizes, _ = languages.setdefault(lang, ([], [], terms.get(lang, 0)))
        sources.append(source)
        sizes.append(total or 0)

    parts = stripes.mapInArrow(lambda batches: _diverge(batches, languages, top), "lang string, source string, part string, item string, value long")
    others = groups.select("lang", F.col("source").alias("item"))
    none = groups.select("lang", "source").join(others, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = parts.unionByName(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergences(spark.read.parquet(f"{folder}/documents.parquet"))

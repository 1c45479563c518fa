"""Packing of tokenised documents into fixed windows.

Documents are cut into full windows and one remainder. The counts of all piece
lengths form a histogram, and non-negative least squares finds how often each
of many short length combinations that fill a window should be used. The rounded
solution is a plan for lengths, not for documents, so its size depends on the
window alone; each piece finds its place from its rank among pieces of its length.
Pieces that would leave windows open are laid end to end instead, and cut where a
window ends.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tsforge.llm.bpe import byte_letters, groups_of_texts
from tsforge.llm.tokens import ChunkEncoder
from tsforge.session import materialize

WINDOW = 4096
END_OF_DOCUMENT = 2
#: Lengths from which combinations of three are formed: the most frequent ones.
FREQUENT_LENGTHS = 64
#: A planned window may leave this share of its tokens empty; fuller ones come from cutting pieces.
MAX_EMPTY_SHARE = 1 / 256
#: Letters that do not stay one letter when a text is normalised and lower-cased. Above these two planes, all do.
UNSTABLE = "".join(c for c in map(chr, range(128, 0x20000)) if c.isalpha() and not ("".join(map(str.lower, normalize("NFC", c))).isalpha() and len(normalize("NFC", c).lower()) == 1))
#: Where a lower-casing word tokenizer surely starts anew: after a blank, and between a stable letter and a full stop or comma.
CHUNKS = re.compile(rf"[ \n]|(?=[.,])(?<=[^\W\d_{UNSTABLE}])")


class WordTokenizer:
    """Ids of a `tokenizers` file for lower-cased words, each distinct word encoded once.

    Chunks of letters go straight to the file's model; all others go through the
    whole tokenizer, so ids are the library's own in every case.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        self.chunks = ChunkEncoder(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        tokenize = self.tokenizer.model.tokenize
        for chunk in chunks:
            word = chunk.lower() if chunk.isascii() else "".join(map(str.lower, normalize("NFC", chunk)))
            if word.isalpha():
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.letters)
                yield [t.id for t in tokenize(word)]
            else:
                yield self.tokenizer.encode(chunk, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ids, at = self.chunks.encode([[c for c in CHUNKS.split(t) if c] for t in texts])
        return [ids[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


@cache
def load(path: str) -> WordTokenizer:
    return WordTokenizer(path)


#: What is known of a piece besides its document.
PIECE = ["start", "length", "ids_crc32", "doc_tokens"]


def text_key() -> Column:
    """Tells texts apart, also those that share a doc_id."""
    return F.unhex(F.md5(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))).alias("text_key")


@contextmanager
def loaded(path: str, keep_words: bool) -> Iterator[WordTokenizer]:
    """The worker's tokenizer, which is forgotten afterwards unless it is to keep its words."""
    yield load(path)
    if not keep_words:
        load.cache_clear()
        pa.default_memory_pool().release_unused()


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, keep_words: bool = True) -> DataFrame:
    """Cut every document's ids, closed by the end id, into full windows and a remainder.

    A null or empty text is a document of the end id alone. With `keep_words`, a worker keeps the
    words it has encoded, some 150 MB, for its next task; leave it out where other steps follow.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with loaded(tokenizer, keep_words) as encoder:
            for batch in batches:
                row = 0
                for texts in groups_of_texts([t or "" for t in batch.column(2).to_pylist()]):
                    out = []
                    for i, ids in enumerate(encoder.encode(texts), row):
                        data = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                        out += [(i, s, min(window, len(data) - s), zlib.crc32(data[s : s + window]), len(data)) for s in range(0, len(data), window)]
                    row += len(texts)
                    places, *columns = (pa.array(c, pa.int64()) for c in zip(*out, strict=True))
                    yield pa.RecordBatch.from_arrays([*(batch.column(k).take(places) for k in (0, 1)), *columns], ["doc_id", "text_key", *PIECE])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(), "text").mapInArrow(run, f"doc_id {kind}, text_key binary, {', '.join(f'{c} long' for c in PIECE)}")


def combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Combinations of one to three present lengths that fill a window exactly, zero-padded to three."""
    present = np.flatnonzero(counts)
    singles = present[present == window]
    pairs = present[(present <= window - present) & (counts[window - present] > 0)]
    top = np.sort(np.argsort(-counts[:window], kind="stable")[:FREQUENT_LENGTHS])
    a, b = (x.ravel() for x in np.meshgrid(top[counts[top] > 0], present, indexing="ij"))
    c = window - a - b
    keep = (a <= b) & (b <= c)
    a, b, c = a[keep], b[keep], c[keep]
    keep = counts[c] > 0
    rows = [np.stack([singles, 0 * singles, 0 * singles]), np.stack([pairs, window - pairs, 0 * pairs]), np.stack([a[keep], b[keep], c[keep]])]
    return np.concatenate(rows, axis=1).T


def solve_repeats(sets: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative x that minimises |Ax - counts|^2, where A counts each length in each combination.

    Accelerated projected gradient; lengths are weighted alike.
    """
    target, used = counts.astype(float), sets > 0
    if not len(sets):
        return np.zeros(0)

    def filled(x: np.ndarray) -> np.ndarray:
        return np.bincount(sets[used], np.repeat(x, used.sum(1)), len(counts))

    def pulled(r: np.ndarray) -> np.ndarray:
        return (r[sets] * used).sum(1)

    curvature = pulled(filled(np.ones(len(sets)))).max()
    x = y = np.zeros(len(sets))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - pulled(filled(y) - target) / curvature)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        y, x = new + (last - 1) / t * (new - x), new
    return x


def plan_windows(counts: np.ndarray, window: int = WINDOW) -> tuple[list[tuple[tuple[int, ...], int]], Counter]:
    """Which lengths share a window, and how often, and how many pieces of each length are to be cut.

    `counts[n]` pieces have length n; each is used once. After the rounded least-squares solution, what
    is left is packed greedily: the longest piece first, then always the longest that fits.
    Where that leaves more than MAX_EMPTY_SHARE of a window empty, its pieces go to those to be cut.
    """
    loose = Counter()
    left, plan = counts.astype(np.int64), []
    sets = combinations(left, window)
    repeats = np.rint(solve_repeats(sets, left)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] <= 0:
            break
        lengths = Counter(sets[k][sets[k] > 0].tolist())
        n = min(int(repeats[k]), *(int(left[size]) // times for size, times in lengths.items()))
        if n:
            plan.append((tuple(lengths.elements()), n))
            for size, times in lengths.items():
                left[size] -= n * times
    sizes = np.flatnonzero(left).tolist()
    while sizes:
        room, chosen = window, Counter()
        at = len(sizes)
        while at := bisect_right(sizes, room, 0, at):
            size = sizes[at - 1]
            times = min(room // size, int(left[size]))
            chosen[size] += times
            room -= times * size
            at -= 1
        n = min(int(left[size]) // times for size, times in chosen.items())
        if room <= window * MAX_EMPTY_SHARE:
            plan.append((tuple(chosen.elements()), n))
        else:
            loose.update({size: n * times for size, times in chosen.items()})
        for size, times in chosen.items():
            left[size] -= n * times
            if not left[size]:
                sizes.remove(size)
    return plan, loose


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece its sequence and its offset there; some run over the end into the next sequence.

    The piece table is stored first: a piece's rank among pieces of its length is
    counted within the stored partitions, then over them, so no length (a third of
    all pieces may share one) is gathered in one task.
    """
    stored = materialize(pieces.withColumn("__part", F.spark_partition_id()))
    by_part = stored.groupBy("__part", "length").count()
    histogram = np.zeros(window + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("count")).collect():  # at most `window` rows
        histogram[length] = n

    # Of each length, the pieces from a rank on: the first one's position over all sequences, and the way to the next.
    steps, position = [], 0
    placed = np.zeros(window + 1, np.int64)
    plan, loose = plan_windows(histogram, window)
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            steps.append((length, placed[length], position + offset, window))
            placed[length] += n
            offset += length
        position += n * window
    for length, n in loose.items():
        steps.append((length, placed[length], position, length))
        position += n * length
    steps = np.array(sorted(steps), np.int64).reshape(-1, 4)
    ranked = (steps[:, 0] << 48) + steps[:, 1]

    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    first = by_part.select("__part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    inside = Window.partitionBy("__part", "length").orderBy("doc_id", "start", "ids_crc32")
    ranks = stored.join(first, ["__part", "length"]).withColumn("__rank", F.col("__first") + F.row_number().over(inside) - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("__rank").to_numpy()
            step = steps[np.searchsorted(ranked, (length << 48) + rank, "right") - 1]
            at = step[:, 2] + (rank - step[:, 1]) * step[:, 3]
            columns = [*batch.columns[:-1], pa.array(at // window), pa.array(at % window)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    names = ["doc_id", "text_key", *PIECE]
    fields = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in names)
    return ranks.select(*names, "__rank").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def cut_pieces(placed: DataFrame, docs: DataFrame, tokenizer: str, window: int = WINDOW, keep_words: bool = True) -> DataFrame:
    """Cut `placed` pieces of `docs` in two where they run over the end of their sequence.

    Only the texts of such pieces are tokenised again, each once, for the checksums of both parts.
    """
    placed = materialize(placed)
    room = F.lit(window) - F.col("offset")
    crossing = placed.where(room < F.col("length")).withColumn("room", room)
    if crossing.isEmpty():
        return placed.drop("text_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with loaded(tokenizer, keep_words) as encoder:
            for batch in batches:
                for key, text, cuts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    ids = np.append(encoder.encode([text or ""])[0], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    rows = [(key, c["start"], c["room"], zlib.crc32(ids[c["start"] :][: c["room"]]), zlib.crc32(ids[c["start"] + c["room"] :])) for c in cuts]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["text_key", "start", "room", "first", "second"])

    # A text has one remainder, so it is cut at no more places than a window has.
    cuts = crossing.groupBy("text_key").agg(F.collect_set(F.struct("start", "room")).alias("cuts"))
    texts = docs.select(text_key(), "text").join(cuts, "text_key").dropDuplicates(["text_key"])
    sums = texts.select("text_key", "text", "cuts").mapInArrow(run, "text_key binary, start long, room long, first long, second long")
    part = lambda start, length, crc, sequence, offset: F.struct(
        start.alias("start"), length.alias("length"), crc.alias("ids_crc32"), F.col("doc_tokens"), sequence.alias("sequence_id"), offset.alias("offset")
    )
    start, length, room, sequence = (F.col(c) for c in ("start", "length", "room", "sequence_id"))
    halves = F.array(
        part(start, room, F.col("first"), sequence, F.col("offset")),
        part(start + room, length - room, F.col("second"), sequence + 1, F.lit(0).cast("long")),
    )
    both = crossing.join(sums, ["text_key", "start", "room"]).select("doc_id", F.inline(halves))
    return placed.where(F.lit(window) - F.col("offset") >= F.col("length")).drop("text_key").unionByName(both)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, keep_words: bool = True) -> DataFrame:
    """Tokenise and pack `docs` (doc_id, text): one row per piece with its place.

    Every id of every row lies in exactly one piece; repeated rows are packed each.
    """
    placed = pack_pieces(token_pieces(docs, tokenizer, window, keep_words=keep_words), window)
    return cut_pieces(placed, docs, tokenizer, window, keep_words)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)

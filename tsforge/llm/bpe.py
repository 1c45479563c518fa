"""Byte-level BPE encoding and decoding by speculation and verification.

For each distinct piece of text, the longest vocabulary entry at every position
proposes a token sequence. A sequence is the true encoding exactly if merging
the bytes of each adjacent pair gives that pair back, so all pairs are tested
at once against a table of judged pairs, and only pieces that fail are merged
step by step.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.llm.tokens import ChunkEncoder

#: The split pattern of byte-level BPE vocabularies with contractions, words, numbers and spaces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Where one piece surely ends: before white space, and between a letter or digit and a full stop or comma.
CHUNKS = re.compile(r"(?=[ \n])(?<=\S)|(?=[.,])(?<=[^\W_])")
TEXTS_AT_ONCE = 1 << 20
JUDGED_PAIRS = 1_000_000
#: Bytes from which a piece is merged through a heap.
LONG_PIECE = 200


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class SpeculativeBpe:
    """Encodes and decodes with a tokenizer file of the `tokenizers` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        to_byte = {c: b for b, c in letters.items()}
        raw = lambda token: bytes(to_byte[c] for c in token)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        added = set(self.added)
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        pairs = [(raw(a), raw(b)) for a, b in pairs]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.bytes = [b""] * (1 + max([*self.ids.values(), *self.added.values()]))
        for token, i in self.ids.items():
            self.bytes[i] = token
        for token, i in self.added.items():
            self.bytes[i] = token.encode()
        #: Entries that merging their own bytes gives; only these may be proposed.
        self.whole = {t: i for t, i in self.ids.items() if len(t) == 1 or self.merge(t) == [i]}
        #: The longest entry that begins with these three bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.whole:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 3))
        self.judged: dict[int, bool] = {}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.chunks = ChunkEncoder(self.encode_chunks)

    def merge(self, piece: bytes) -> list[int]:
        """Exact encoding: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
        if len(piece) > LONG_PIECE:
            return self.merge_long(piece)
        ids, rank_of, never = [self.single[b] for b in piece], self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            ids[at : at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), never)
        return ids

    def merge_long(self, piece: bytes) -> list[int]:
        """The same for long pieces: pairs wait in a heap, and neighbours are linked, so that no step searches the piece."""
        ids, rank_of, n = [self.single[b] for b in piece], self.ranks.get, len(piece)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := rank_of(pair)) is not None]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            # A pair that a merge has changed in the meantime has another rank, or none.
            if ids[i] < 0 or j >= n or rank_of((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (new := rank_of((ids[left], ids[after[left]]))) is not None:
                    heappush(waiting, (new, left))
        return [t for t in ids if t >= 0]

    def propose(self, piece: bytes) -> list[int]:
        """Greedy longest match."""
        out, at, n, whole, reach = [], 0, len(piece), self.whole, self.reach
        while at < n:
            end = at + reach.get(piece[at : at + 3], 3)
            while (token := whole.get(piece[at:end])) is None:
                end -= 1
            out.append(token)
            at = min(end, n)
        return out

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each adjacent pair: does merging its joined bytes give the pair back?"""
        if len(self.judged) > JUDGED_PAIRS:
            self.judged.clear()
        keys, back = np.unique(left * len(self.bytes) + right, return_inverse=True)
        verdicts = np.empty(len(keys), bool)
        for i, key in enumerate(keys.tolist()):
            verdict = self.judged.get(key)
            if verdict is None:
                a, b = divmod(key, len(self.bytes))
                verdict = self.judged[key] = self.merge(self.bytes[a] + self.bytes[b]) == [a, b]
            verdicts[i] = verdict
        return verdicts[back]

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        proposed = [self.propose(p) for p in pieces]
        size = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(size.sum()))
        piece = np.repeat(np.arange(len(pieces)), size)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        wrong = inner[~self.fits(flat[inner], flat[inner + 1])]
        for i in np.unique(piece[wrong]).tolist():
            proposed[i] = self.merge(pieces[i])
        return proposed

    def encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        split = [PIECES.findall(c) for c in chunks]
        pieces = dict.fromkeys(p for s in split for p in s)
        ids = dict(zip(pieces, self.encode_pieces([p.encode() for p in pieces]), strict=True))
        return ([t for p in s for t in ids[p]] if len(s) != 1 else ids[s[0]] for s in split)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts. The strings of added tokens are found first, as the library does."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            for part in self.split_added.split(text) if self.split_added else [text]:
                parts.append(part)
                owner.append(i)
        ids, at = self.chunks.encode([[] if p in self.added else CHUNKS.split(p) if p else [] for p in parts])
        out = [[] for _ in texts]
        for k, part in enumerate(parts):
            out[owner[k]].append(np.array([self.added[part]], np.uint32) if part in self.added else ids[at[k] : at[k + 1]])
        return [o[0] if len(o) == 1 else np.concatenate(o) for o in out]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_loaded: dict[str, SpeculativeBpe] = {}


def load(path: str) -> SpeculativeBpe:
    """The encoder of a tokenizer file; one per Python worker."""
    if path not in _loaded:
        _loaded[path] = SpeculativeBpe(path)
    return _loaded[path]


def groups_of_texts(texts: list[str]) -> Iterator[list[str]]:
    """Runs of whole texts of about TEXTS_AT_ONCE characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= TEXTS_AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode each whole text: the kept columns, then `ids` and the `decoded` text.

    `ids` is binary: unsigned little-endian 32-bit integers, the form in which
    training jobs read token buffers. A null text counts as empty: no ids, empty
    decoded text. Repeated rows each give a row; columns not named are ignored.
    """
    kept = docs.select(*keep, F.col(text).alias("__text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            row = 0
            for texts in groups_of_texts([t or "" for t in batch.column(len(keep)).to_pylist()]):
                ids = bpe.encode(texts)
                arrays = [batch.column(k).slice(row, len(texts)) for k in range(len(keep))]
                arrays += [pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(map(bpe.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, [*keep, "ids", "decoded"])
                row += len(texts)

    return kept.mapInArrow(run, f"{fields}, ids binary, decoded string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and SHA-256 digests of ids and decoded text for every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )

"""URL block and allow lists as cascades of Bloom filters.

The first filter holds the listed keys. The second holds those keys of the corpus
that the first reports wrongly, the third the listed keys that the second reports
wrongly, and so on until none is left. Over the keys it was built for, which are
all keys that the corpus can ask for, the cascade's answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.llm.text import mix, text_hashes
from tsforge.session import materialize

#: Keys whose cascade one task builds.
KEYS_PER_SHARD = 1_000_000
#: Filter bytes that go to every task at once; larger lists take several passes over the rows.
PASS_BYTES = 64 << 20

#: Address rules by host and path start; the longest that fits wins.
ADDRESS_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Host name parts of pages that are not wanted in a training corpus.
UNWANTED_TERMS = ("adult", "ads-track", "casino", "cheap-pills", "free-bets", "spam")


def _places(hashes: np.ndarray, level: int, count: int, bits: int) -> np.ndarray:
    salts = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(64 * level)
    return mix(hashes[:, None] + salts * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(bits)


def _contains(level: int, count: int, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _places(hashes, level, count, 8 * len(bits))
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Levels (hash functions, bits) that tell the hashes `listed` from `others` without error."""
    levels = []
    while len(listed):
        rate = min(0.5, 0.7 * len(listed) / max(1, len(others))) if not levels else 0.5
        count = max(1, round(-np.log2(rate)))
        size = int(np.ceil(1.45 * len(listed) * count / 8)) + 1
        marked = np.zeros(8 * size, bool)
        marked[_places(listed, len(levels), count, 8 * size)] = True
        bits = np.packbits(marked, bitorder="little")
        wrong = others[_contains(len(levels), count, bits, others)]
        levels.append((count, bits))
        if len(levels) > 200:
            raise ValueError("a listed and an unlisted key have the same hash")
        listed, others = wrong, listed
    return levels


def in_cascade(levels: Sequence[tuple[int, np.ndarray]], hashes: np.ndarray) -> np.ndarray:
    """Exact membership for keys that the cascade was built for."""
    answer, rest = np.zeros(len(hashes), bool), np.arange(len(hashes))
    for level, (count, bits) in enumerate(levels):
        rest = rest[_contains(level, count, bits, hashes[rest])]
        answer[rest] = level % 2 == 0
    return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def lookup_keys(host: str, path: str, lengths: Sequence[int]) -> list[str]:
    """Every key under which a rule or listed host would fit, longest first.

    A rule's key is its host and path; a listed host's key is the host alone.
    """
    labels = host.split(".") if host else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    keys = {h + path[:n] for h in hosts for n in lengths if len(path) >= n}
    return sorted(keys, key=lambda k: (-len(k), k)) + ([host] if host else [])


def corpus_keys(pages: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """All distinct lookup keys of `pages` (host, path), with their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            keys = pa.array(list({k for h, p in pairs for k in lookup_keys(h, p, lengths)}), pa.string())
            yield pa.RecordBatch.from_arrays([keys, pa.array(text_hashes(keys).view(np.int64))], ["key", "hash"])

    heads = pages.select("host", F.substring("path", 1, max(lengths)).alias("path")).distinct()
    return heads.mapInArrow(run, "key string, hash long").distinct()


def cascade_table(universe: DataFrame) -> DataFrame:
    """Cascades of `universe` (hash, listed): one row per shard and level."""
    shards = F.lit(1 + universe.count() // KEYS_PER_SHARD).cast("long")

    def run(table: pa.Table) -> pa.Table:
        hashes, listed = table["hash"].to_numpy().view(np.uint64), table["listed"].to_numpy()
        levels = build_cascade(hashes[listed], hashes[~listed])
        shard = pa.array([table["shard"][0].as_py()] * len(levels), pa.int64())
        return pa.table([shard, pa.array(range(len(levels)), pa.int32()), pa.array([c for c, _ in levels], pa.int32()), pa.array([b.tobytes() for _, b in levels], pa.binary())], ["shard", "level", "count", "bits"])

    keyed = universe.withColumn("shard", F.pmod("hash", shards).cast("long"))
    return keyed.groupBy("shard").applyInArrow(run, "shard long, level int, count int, bits binary").withColumn("shards", shards)


def match_urls(pages: DataFrame, cascades: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Add `matched`, the longest listed key of each row's `host` and `path`, or null.

    A rule's key comes before a bare host. The filters travel in passes of bounded size.
    """
    sizes = cascades.groupBy("shard", "shards").agg(F.sum(F.octet_length("bits")).alias("bytes")).orderBy("shard").collect()  # one row per million keys
    passes, room = [[]], PASS_BYTES
    for row in sizes:
        if row["bytes"] > room and passes[-1]:
            passes.append([])
            room = PASS_BYTES
        passes[-1].append(row["shard"])
        room -= row["bytes"]

    matched = pages.withColumn("matched", F.lit(None).cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in matched.schema.fields)
    for shards in passes if sizes else []:
        levels: dict[int, list] = {}
        for row in cascades.where(F.col("shard").isin(shards)).orderBy("shard", "level").collect():
            levels.setdefault(row["shard"], []).append((row["count"], np.frombuffer(row["bits"], np.uint8)))
        matched = matched.mapInArrow(_matcher(levels, sizes[0]["shards"], lengths), schema)
    return matched


def _matcher(levels: dict[int, list], shards: int, lengths: Sequence[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            heads = [(h, p[: max(lengths)]) for h, p in zip(hosts, paths, strict=True)]
            keys = {head: lookup_keys(*head, lengths) for head in set(heads)}
            every = list({k for ks in keys.values() for k in ks})
            hashes = text_hashes(pa.array(every, pa.string()))
            inside = np.zeros(len(every), bool)
            shard = hashes.view(np.int64) % shards
            for number, cascade in levels.items():
                own = np.flatnonzero(shard == number)
                inside[own] = in_cascade(cascade, hashes[own])
            listed = {k for k, yes in zip(every, inside.tolist(), strict=True) if yes}
            best = []
            for head, earlier in zip(heads, batch.column("matched").to_pylist(), strict=True):
                best.append(next((k for k in keys[head] if k == earlier or k in listed), None))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(best, pa.string())], batch.schema.names)

    return run


def judge_urls(pages: DataFrame, rules: dict[str, str], listed_hosts: DataFrame) -> DataFrame:
    """Verdict on each row of `pages` (page_id, url).

    `rules` maps a host and path start to allow or block; it covers all subdomains of
    its host. Where no rule fits, pages of `listed_hosts` (host) are blocked and all
    others allowed. Null and unreadable URLs have empty parts and are allowed.
    Returns page_id, host, path, the rule that decided (else null) and the verdict.
    """
    lengths = sorted({len(rule) - rule.index("/") for rule in rules}) or [0]
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = listed_hosts.select(F.col("host").alias("key"), F.lit(True).alias("hosted")).distinct()
    universe = corpus_keys(parts, lengths).join(hosts, "key", "left")
    universe = universe.select("hash", (F.coalesce("hosted", F.lit(False)) | F.col("key").isin(list(rules))).alias("listed"))
    matched = match_urls(parts, materialize(cascade_table(materialize(universe))), lengths)
    rule = F.when(F.contains("matched", F.lit("/")), F.col("matched"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    decided = F.when(rule.isNotNull(), F.try_element_at(verdicts, rule)) if rules else F.lit(None).cast("string")
    listed = F.when(F.col("matched").isNotNull(), "block").otherwise("allow")
    return matched.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(decided, listed).alias("verdict"))


def unwanted_hosts(pages: DataFrame, terms: Sequence[str] = UNWANTED_TERMS) -> DataFrame:
    """Hosts of `pages` (url) whose name contains one of `terms`."""
    host, _ = url_parts(F.col("url"))
    return pages.select(host.alias("host")).distinct().where(F.col("host").rlike("|".join(terms)))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the address rules and the list of unwanted hosts."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, ADDRESS_RULES, unwanted_hosts(pages))

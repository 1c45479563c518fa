"""Severity of toxic language by cumulative-link ordinal regression.

The probability that a text exceeds a grade is a logistic function of one weighted
sum of its features minus that grade's threshold, so all grades share the weights.
Features are words and the first four and five bytes of longer words, which catch
inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.llm.text import ALPHANUMERIC, lower_ascii, prefix_hashes, slices, substring_hash, word_spans
from tsforge.session import materialize

#: At most this many labelled documents are used to fit; they are chosen by a hash of their id.
SAMPLE_DOCUMENTS = 20_000
MAX_FEATURES = 4096
#: Least log-likelihood ratio between a feature and the toxic label (chance: under 1 in 100,000).
MIN_ASSOCIATION = 20.0
GRADES = 3


class SeverityModel(NamedTuple):
    features: np.ndarray  #: sorted feature hashes
    weights: np.ndarray
    thresholds: np.ndarray  #: one per grade above the first, increasing


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of whole texts: first row, number of texts, and text number and hash of every feature."""
    for first, data, offsets in slices(column):
        data = lower_ascii(data)
        start, end, text = word_spans(data, offsets, ALPHANUMERIC)
        prefix = prefix_hashes(data)
        texts, hashes = [text], [substring_hash(prefix, start, end)]
        for size in (4, 5):
            longer = end - start > size
            texts.append(text[longer])
            hashes.append(substring_hash(prefix, start[longer], start[longer] + size) + np.uint64(size))
        yield first, len(offsets) - 1, np.concatenate(texts), np.concatenate(hashes)


def known_features(column: pa.Array, features: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: number of texts, then text, feature number and count of each feature found."""
    for _, n, text, hashes in text_features(column):
        at = np.minimum(np.searchsorted(features, hashes), max(0, len(features) - 1))
        found = features[at] == hashes if len(features) else np.zeros(len(at), bool)
        keys, counts = np.unique(text[found] * max(1, len(features)) + at[found], return_counts=True)
        yield n, keys // max(1, len(features)), keys % max(1, len(features)), counts


def feature_associations(labelled: DataFrame) -> DataFrame:
    """Documents with and without the toxic label that hold each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, _, text, hashes in text_features(batch.column(0)):
                order = np.lexsort((text, hashes))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                features, back = np.unique(hashes[new], return_inverse=True)
                bad = np.bincount(back, toxic[first + text[new]], len(features)).astype(np.int64)
                both = np.bincount(back, minlength=len(features))
                yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(bad), pa.array(both - bad)], ["feature", "toxic", "clean"])

    rows = labelled.select("text", "toxic").mapInArrow(run, "feature long, toxic long, clean long")
    return rows.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative logit model, by gradient steps with a small ridge penalty."""
    above = grades[:, None] > np.arange(GRADES - 1)
    weights, cuts = np.zeros(n_features), np.linspace(1.0, 2.0, GRADES - 1)
    moments = np.zeros((2, n_features + GRADES - 1))
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns] * values, len(grades))
        error = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30))) - above
        pull = np.bincount(columns, error.sum(1)[rows] * values, n_features) / len(grades) + 1e-4 * weights
        gradient = np.concatenate([pull, -error.mean(0)])
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        move = 0.1 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        weights -= move[:n_features]
        cuts = np.sort(cuts - move[n_features:])
    return weights, cuts


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on labelled documents: `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    Grade 0 is a clean document. Toxic ones are graded by how many features
    typical of toxic documents they hold: up to the median, or more. Rows without
    id or label are left out; without toxic rows the model calls nothing toxic.
    """
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))  # at most SAMPLE_DOCUMENTS ids

    totals = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    all_rows, bad = max(totals["n"], 1), totals["bad"]
    if not bad:
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(GRADES - 1, 30.0))
    both = F.col("toxic") + F.col("clean")
    share = lambda part, whole: F.when(part > 0, part * F.log(part * all_rows / (both * whole))).otherwise(0.0)
    typical = F.col("toxic") * all_rows > both * bad
    ranked = feature_associations(labelled).where(typical).withColumn("association", 2 * (share(F.col("toxic"), bad) + share(F.col("clean"), max(all_rows - bad, 1))))
    best = ranked.where(F.col("association") > MIN_ASSOCIATION).orderBy(F.desc("association"), "feature").limit(MAX_FEATURES)
    features = np.sort(np.array([r["feature"] for r in best.collect()], np.int64).view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for n, text, feature, count in known_features(batch.column(0), features):
                ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x, pa.int64())) for x in (feature, count)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, n), *lists], ["toxic", "features", "counts"])
                row += n

    found = labelled.select("text", F.col("toxic").cast("long")).mapInArrow(run, "toxic long, features array<long>, counts array<long>").collect()
    rows = np.repeat(np.arange(len(found)), [len(r["features"]) for r in found])
    columns = np.array([f for r in found for f in r["features"]], np.int64)
    counts = np.array([c for r in found for c in r["counts"]], float)
    toxic = np.array([r["toxic"] > 0 for r in found])
    amount = np.bincount(rows, counts, len(found))
    grades = np.where(toxic, 1 + (amount > np.median(amount[toxic])), 0)
    return SeverityModel(features, *fit_ordinal(rows, columns, np.log1p(counts), grades, len(features)))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add `severity`, the expected grade, and `toxic`, whether any grade above 0 is likelier than not.

    All columns of `docs` stay, except earlier ones with these two names. Null and
    empty texts have no features and get the severity of such a text.
    """
    names = [c for c in docs.columns if c not in ("severity", "toxic")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.bincount(text, model.weights[feature] * np.log1p(count), n) if len(feature) else np.zeros(n) for n, text, feature, count in known_features(batch.column("text"), model.features)]
            score = np.concatenate(scores) if scores else np.zeros(0)
            above = 1 / (1 + np.exp(np.clip(model.thresholds - score[:, None], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(1)), pa.array(above[:, 0] > 0.5)], [*names, "severity", "toxic"])

    rows = docs.select(names)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{fields}, severity double, toxic boolean")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_severity(docs, model).select("doc_id", "severity", "toxic", (~F.col("toxic")).alias("kept"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that a model fitted on `labels` does not find toxic; columns as before."""
    scored = score_severity(docs, fit_severity(docs, labels))
    return scored.where("not toxic").select(docs.columns)

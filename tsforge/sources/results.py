"""Saved experiment result documents: parsing, validity and de-duplication.

A document body is the JSON of one experiment run, with up to three members:
`classification` (an array of per-dataset objects), `forecasting` and
`anomaly_detection`. Bodies are parsed once with a fixed schema; a bare `NaN`
token is a valid number. A body that is not valid JSON (for example cut off
mid-write) is skipped; a field of an unexpected type is null and costs no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

D = T.DoubleType()
ARR_D = T.ArrayType(D)
ARR_S = T.ArrayType(T.StringType())

IMPORTANCE_FIELDS = [
    T.StructField("feat_names", ARR_S),
    T.StructField("shap_importance", ARR_D),
    T.StructField("n_pruned", D),
]

CLASSIFICATION_ENTRY = T.StructType(
    [T.StructField("dataset", T.StringType())]
    + [T.StructField(f"{m}_{k}", D) for m in ("raw", "c22", "shap") for k in ("acc", "f1")]
    + IMPORTANCE_FIELDS
    + [
        T.StructField("catch22_time", D),
        T.StructField("y_te", ARR_D),
        T.StructField("y_pred_shap", ARR_D),
    ]
)

FORECASTING_ENTRY = T.StructType(
    [T.StructField(f"{m}_{k}", D) for m in ("raw", "lr", "emb", "shap") for k in ("mse", "mae")]
    + IMPORTANCE_FIELDS
    + [T.StructField(c, ARR_D) for c in ("y_te", "y_pred_lr", "y_pred_emb")]
)

ANOMALY_ENTRY = T.StructType(
    [T.StructField(f"{m}_{k}", D) for m in ("raw", "c22", "shap") for k in ("f1", "auc")]
    + IMPORTANCE_FIELDS
    + [T.StructField(c, ARR_D) for c in ("y_wins", "scores_raw", "scores_c22", "scores_shap", "bvp", "labels")]
)

BODY_SCHEMA = T.StructType(
    [
        T.StructField("classification", T.ArrayType(CLASSIFICATION_ENTRY)),
        T.StructField("forecasting", FORECASTING_ENTRY),
        T.StructField("anomaly_detection", ANOMALY_ENTRY),
    ]
)

# Metric keys of each member, as (method, metric) pairs: a key is METHOD_METRIC.
CLASSIFICATION_METRICS = [(m, k) for m in ("raw", "c22", "shap") for k in ("acc", "f1")]
FORECASTING_METRICS = [(m, k) for m in ("raw", "lr", "emb", "shap") for k in ("mse", "mae")]
ANOMALY_METRICS = [(m, k) for m in ("raw", "c22", "shap") for k in ("f1", "auc")]


def is_json_object(body: F.Column) -> F.Column:
    """Whether a text is one JSON object and nothing else; bare NaN and Infinity count as numbers.

    An object may repeat a member name. The parser ignores what follows a value, so the
    text is also tested as an element of an array and as a member of an object: no
    text with anything after its first value passes as both.
    """
    plain = F.regexp_replace(body, r"([:\[,]\s*)(NaN|-?Infinity)(?=\s*[,\]}])", "$1null")
    element = F.json_array_length(F.concat(F.lit("["), plain, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"a":'), plain, F.lit(',"b":0}'))) == F.array(F.lit("a"), F.lit("b"))
    # The parser also takes single quotes, which JSON allows only within strings.
    quoted = F.regexp_replace(plain, r'"(?:[^"\\]++|\\.)*+"', "").contains("'")
    return F.coalesce(plain.rlike(r"^\s*\{") & ~quoted & element & member, F.lit(False))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add `doc`, the parsed body, and `valid`. Parsing is a projection: no shuffle."""
    parsed = F.from_json(F.col("body"), BODY_SCHEMA, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    return docs.withColumn("doc", parsed).withColumn("valid", is_json_object(F.col("body")))


def invalid_documents(docs: DataFrame) -> DataFrame:
    """The documents skipped because their body is not valid JSON."""
    return parse_documents(docs).where(~F.col("valid")).select("doc_id", "path", "written_at")


def valid_documents(docs: DataFrame) -> DataFrame:
    """Parsed valid documents: doc_id, path, written_at and `doc`."""
    return parse_documents(docs).where("valid").select("doc_id", "path", "written_at", "doc")


def first_saves(docs: DataFrame) -> DataFrame:
    """Valid documents without re-saves: of documents with the same path and body,
    only the earliest (by written_at, then doc_id) is kept.

    Bodies are compared by their SHA-256 digest, so the grouping shuffles
    only small rows; the kept ids are then semi-joined back.
    """
    digests = docs.select("doc_id", "path", "written_at", F.sha2(F.col("body"), 256).alias("_h"))
    kept = digests.groupBy("path", "_h").agg(
        F.min_by(F.col("doc_id"), F.struct("written_at", "doc_id")).alias("doc_id")
    )
    return valid_documents(docs.join(kept.select("doc_id"), "doc_id", "left_semi"))


def classification_entries(parsed: DataFrame) -> DataFrame:
    """One row per classification element: doc_id, pos (0-based) and `e`."""
    return parsed.select("doc_id", F.posexplode("doc.classification").alias("pos", "e")).select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "e"
    )


def forecasting_entries(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("doc.forecasting").isNotNull()).select(
        "doc_id", F.lit(0).alias("pos"), F.col("doc.forecasting").alias("e")
    )


def anomaly_entries(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("doc.anomaly_detection").isNotNull()).select(
        "doc_id", F.lit(0).alias("pos"), F.col("doc.anomaly_detection").alias("e")
    )


def _metric_rows(entries: DataFrame, task: str, pairs: list[tuple[str, str]], dataset: F.Column) -> DataFrame:
    cells = F.array(
        *[
            F.struct(F.lit(m).alias("method"), F.lit(k).alias("metric"), F.col(f"e.{m}_{k}").alias("value"))
            for m, k in pairs
        ]
    )
    rows = entries.select("doc_id", "pos", dataset.alias("dataset"), F.explode(cells).alias("c"))
    return rows.where(F.col("c.value").isNotNull()).select(
        "doc_id",
        F.lit(task).alias("task"),
        F.col("pos").alias("position"),
        "dataset",
        F.col("c.method").alias("method"),
        F.col("c.metric").alias("metric"),
        F.col("c.value").alias("value"),
    )


def metric_rows(parsed: DataFrame) -> DataFrame:
    """Tidy (doc_id, task, position, dataset, method, metric, value) rows of all members."""
    null_ds = F.lit(None).cast("string")
    return (
        _metric_rows(classification_entries(parsed), "classification", CLASSIFICATION_METRICS, F.col("e.dataset"))
        .unionByName(_metric_rows(forecasting_entries(parsed), "forecasting", FORECASTING_METRICS, null_ds))
        .unionByName(_metric_rows(anomaly_entries(parsed), "anomaly_detection", ANOMALY_METRICS, null_ds))
    )


def importance_entries(parsed: DataFrame) -> DataFrame:
    """Every stored importance vector: doc_id, task, pos, names, importances, n_pruned.

    Entries lacking one of the three keys, or with names and importances of
    different lengths, are left out.
    """
    parts = []
    for task, entries in (
        ("classification", classification_entries(parsed)),
        ("forecasting", forecasting_entries(parsed)),
        ("anomaly_detection", anomaly_entries(parsed)),
    ):
        parts.append(
            entries.select(
                "doc_id",
                F.lit(task).alias("task"),
                "pos",
                F.col("e.feat_names").alias("names"),
                F.col("e.shap_importance").alias("imp"),
                F.col("e.n_pruned").cast("long").alias("n_pruned"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(
        F.col("names").isNotNull()
        & F.col("imp").isNotNull()
        & F.col("n_pruned").isNotNull()
        & (F.size("names") == F.size("imp"))
    )

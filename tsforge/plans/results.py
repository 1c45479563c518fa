"""Jobs over saved experiment result documents (`result_docs`).

Every job parses the bodies once (a projection), keeps valid JSON, and unless
it lists all documents, ignores re-saves of the same path and body. Stored
arrays (labels, predictions, scores) live inside one document, so they are
exploded into rows and scored with the grouped metrics of
`tsforge.operators.metrics`, one pass for all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.operators.metrics import binary_f1, roc_auc, weighted_f1
from tsforge.sources.results import (
    anomaly_entries,
    classification_entries,
    first_saves,
    forecasting_entries,
    importance_entries,
    invalid_documents,
    metric_rows,
    valid_documents,
)
from tsforge.sources.tables import read_table

TOP_K = 15
TRACE_POINTS = 200
ANOMALY_METHODS = ("raw", "c22", "shap")


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_docs")


def results_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Tidy metric rows of every valid document (re-saves included, under their own doc_id)."""
    return metric_rows(valid_documents(_docs(spark, folder)))


def invalid_result_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The documents skipped by the reload because their body is not valid JSON."""
    return invalid_documents(_docs(spark, folder))


# DuckDB has no bare-NaN JSON numbers, so the oracle quotes them first and
# casts each value; 'NaN' casts to a NaN double.
_DOCS_SQL = r"""
d AS (SELECT doc_id, path, written_at,
             regexp_replace(body, '([\[:,]\s*)NaN', '\1"NaN"', 'g') AS b FROM result_docs),
v AS (SELECT * FROM d WHERE json_valid(b)),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY path, b ORDER BY written_at, doc_id) = 1),
"""


def _cls_entries_sql(src: str) -> str:
    return f"""
SELECT doc_id, CAST(pos AS INTEGER) AS pos, json_extract(b, '$.classification[' || pos || ']') AS e
FROM (SELECT doc_id, b, unnest(range(CAST(coalesce(json_array_length(b, '$.classification'), 0) AS BIGINT))) AS pos FROM {src})
"""


def _num(e: str, key: str) -> str:
    return f"TRY_CAST({e} ->> '{key}' AS DOUBLE)"


def _arr(e: str, key: str) -> str:
    return f"list_transform(json_extract_string({e}, '$.{key}[*]'), lambda x: TRY_CAST(x AS DOUBLE))"


def _metric_rows_sql(src: str) -> str:
    forecasting = "json_extract(b, '$.forecasting')"
    anomaly = "json_extract(b, '$.anomaly_detection')"
    parts = [
        f"SELECT doc_id, 'classification' AS task, pos AS position, e ->> 'dataset' AS dataset, "
        f"'{m}' AS method, '{k}' AS metric, {_num('e', f'{m}_{k}')} AS value FROM c"
        for m in ("raw", "c22", "shap") for k in ("acc", "f1")
    ]
    parts += [
        f"SELECT doc_id, 'forecasting', 0, NULL, '{m}', '{k}', {_num(forecasting, f'{m}_{k}')} FROM {src}"
        for m in ("raw", "lr", "emb", "shap") for k in ("mse", "mae")
    ]
    parts += [
        f"SELECT doc_id, 'anomaly_detection', 0, NULL, '{m}', '{k}', {_num(anomaly, f'{m}_{k}')} FROM {src}"
        for m in ("raw", "c22", "shap") for k in ("f1", "auc")
    ]
    return (
        "WITH " + _DOCS_SQL + f"c AS ({_cls_entries_sql(src)}),\nm AS (\n" + "\nUNION ALL\n".join(parts)
        + ")\nSELECT doc_id, task, CAST(position AS INTEGER) AS position, dataset, method, metric, value "
        "FROM m WHERE value IS NOT NULL"
    )


RESULTS_RELOAD_SQL = _metric_rows_sql("v")


def stored_classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of the stored pruned-model predictions per classification entry."""
    entries = classification_entries(first_saves(_docs(spark, folder)))
    ok = entries.where(
        (F.size("e.y_te") == F.size("e.y_pred_shap")) & (F.size("e.y_te") > 0)
    ).select("doc_id", "pos", F.col("e.dataset").alias("dataset"), F.arrays_zip(F.col("e.y_te").alias("y"), F.col("e.y_pred_shap").alias("p")).alias("z"))
    pairs = ok.select("doc_id", "pos", "dataset", F.explode("z").alias("z")).select(
        "doc_id", "pos", "dataset", F.col("z.y").alias("y"), F.col("z.p").alias("p")
    )
    keys = ["doc_id", "pos", "dataset"]
    acc = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("y") == F.col("p")).cast("double")).alias("accuracy")
    )
    f1 = weighted_f1(pairs, keys, "y", "p").drop("n")
    return acc.join(f1, keys).select("doc_id", "pos", "dataset", "n", "accuracy", "f1")


STORED_CLASSIFICATION_METRICS_SQL = (
    "WITH " + _DOCS_SQL + f"c AS ({_cls_entries_sql('f')}),\n"
    + f"""
a AS (SELECT doc_id, pos, e ->> 'dataset' AS dataset, {_arr('e', 'y_te')} AS y, {_arr('e', 'y_pred_shap')} AS p FROM c),
ok AS (SELECT * FROM a WHERE len(y) = len(p) AND len(y) > 0),
pr AS (SELECT doc_id, pos, dataset, unnest(y) AS y, unnest(p) AS p FROM ok),
cls AS (SELECT doc_id, pos, dataset, y AS k FROM pr UNION SELECT doc_id, pos, dataset, p FROM pr),
per AS (SELECT cls.doc_id, cls.pos, cls.dataset, cls.k,
               (SELECT count(*) FROM pr WHERE pr.doc_id = cls.doc_id AND pr.pos = cls.pos AND pr.y = cls.k AND pr.p = cls.k) AS tp,
               (SELECT count(*) FROM pr WHERE pr.doc_id = cls.doc_id AND pr.pos = cls.pos AND pr.y = cls.k) AS sup,
               (SELECT count(*) FROM pr WHERE pr.doc_id = cls.doc_id AND pr.pos = cls.pos AND pr.p = cls.k) AS pc
        FROM cls),
w AS (SELECT doc_id, pos, dataset,
             sum(CASE WHEN sup + pc = 0 THEN 0 ELSE 2.0 * tp / (sup + pc) END * sup) / sum(sup) AS f1 FROM per GROUP BY ALL)
SELECT doc_id, pos, dataset, CAST(count(*) AS BIGINT) AS n, avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) AS accuracy, any_value(w.f1) AS f1
FROM pr JOIN w USING (doc_id, pos, dataset) GROUP BY doc_id, pos, dataset
"""
)


def _window_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and method: stored window labels and scores of equal non-zero length,
    with the contamination (mean label) and the interpolated (1 - contamination) quantile."""
    entries = anomaly_entries(first_saves(_docs(spark, folder)))
    per = entries.select(
        "doc_id",
        F.col("e.y_wins").alias("y"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("method"), F.col(f"e.scores_{m}").alias("s")) for m in ANOMALY_METHODS])
        ).alias("m"),
    ).select("doc_id", "y", F.col("m.method").alias("method"), F.col("m.s").alias("s"))
    per = per.where((F.size("y") == F.size("s")) & (F.size("y") > 0))
    n = F.size("y")
    contamination = F.aggregate("y", F.lit(0.0), lambda a, v: a + v) / n
    per = per.withColumn("contamination", contamination).withColumn("_sorted", F.array_sort("s"))
    h = (n - 1) * (F.lit(1.0) - F.col("contamination"))
    lo = F.element_at("_sorted", (F.floor(h) + 1).cast("int"))
    hi = F.element_at("_sorted", (F.ceil(h) + 1).cast("int"))
    per = per.withColumn("threshold", lo + (h - F.floor(h)) * (hi - lo))
    return per.select("doc_id", "method", n.cast("long").alias("n"), "contamination", "threshold", "y", "s")


def stored_score_contamination_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored window score with its label and flag (score above the document's quantile)."""
    per = _window_scores(spark, folder)
    rows = per.select(
        "doc_id", "method", "threshold", F.posexplode(F.arrays_zip(F.col("y").alias("y"), F.col("s").alias("s"))).alias("pos", "z")
    )
    return rows.select(
        "doc_id",
        "method",
        F.col("pos").cast("int").alias("pos"),
        F.col("z.s").alias("score"),
        F.col("z.y").cast("int").alias("label"),
        (F.col("z.s") > F.col("threshold")).cast("int").alias("flag"),
    )


def stored_anomaly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of the quantile flags and ROC AUC of the stored window scores, per document and method."""
    per = _window_scores(spark, folder)
    rows = per.select(
        "doc_id", "method", "threshold", F.explode(F.arrays_zip(F.col("y").alias("y"), F.col("s").alias("s"))).alias("z")
    ).select(
        "doc_id",
        "method",
        F.col("z.y").alias("label"),
        F.col("z.s").alias("score"),
        (F.col("z.s") > F.col("threshold")).cast("int").alias("flag"),
    )
    keys = ["doc_id", "method"]
    f1 = binary_f1(rows, keys, "label", "flag")
    auc = roc_auc(rows, keys, "label", "score")
    head = per.select("doc_id", "method", "n", "contamination", "threshold")
    return head.join(f1, keys).join(auc, keys).select("doc_id", "method", "n", "contamination", "threshold", "f1", "auc")


_ANOMALY_SCORES_SQL = (
    "WITH " + _DOCS_SQL + "\n"
    + "a AS (SELECT doc_id, json_extract(b, '$.anomaly_detection') AS e FROM f WHERE json_extract(b, '$.anomaly_detection') IS NOT NULL),\n"
    + "s AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT doc_id, '{m}' AS method, {_arr('e', 'y_wins')} AS y, {_arr('e', 'scores_' + m)} AS s FROM a"
        for m in ANOMALY_METHODS
    )
    + "),\n"
    + """ok AS (SELECT doc_id, method, y, s, list_avg(y) AS contamination FROM s WHERE len(y) = len(s) AND len(y) > 0),
pts AS (SELECT doc_id, method, contamination, unnest(y) AS label, unnest(s) AS score,
               unnest(range(CAST(len(y) AS BIGINT))) AS pos FROM ok),
hq AS (SELECT doc_id, method, contamination, len(s) AS n, list_sort(s) AS srt, (len(s) - 1) * (1 - contamination) AS h FROM ok),
th AS (SELECT doc_id, method, contamination, n,
              srt[CAST(floor(h) AS BIGINT) + 1] + (h - floor(h)) * (srt[CAST(ceil(h) AS BIGINT) + 1] - srt[CAST(floor(h) AS BIGINT) + 1]) AS threshold
       FROM hq)
"""
)

STORED_SCORE_CONTAMINATION_FLAGS_SQL = _ANOMALY_SCORES_SQL + """
SELECT doc_id, method, CAST(pos AS INTEGER) AS pos, score, CAST(label AS INTEGER) AS label,
       CAST(score > threshold AS INTEGER) AS flag
FROM pts JOIN th USING (doc_id, method, contamination)
"""

STORED_ANOMALY_METRICS_SQL = _ANOMALY_SCORES_SQL + """,
fl AS (SELECT pts.*, th.threshold, th.n, CASE WHEN score > threshold THEN 1 ELSE 0 END AS flag
       FROM pts JOIN th USING (doc_id, method, contamination)),
f1 AS (SELECT doc_id, method,
              coalesce(2.0 * count(*) FILTER (WHERE label = 1 AND flag = 1) /
                 nullif(2 * count(*) FILTER (WHERE label = 1 AND flag = 1) + count(*) FILTER (WHERE label <> 1 AND flag = 1)
                        + count(*) FILTER (WHERE label = 1 AND flag = 0), 0), 0.0) AS f1
       FROM fl GROUP BY ALL),
auc AS (SELECT p.doc_id, p.method,
               CASE WHEN count(*) = 0 THEN NULL ELSE
               (sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END)) / count(*) END AS auc
        FROM fl p JOIN fl q ON p.doc_id = q.doc_id AND p.method = q.method AND p.label = 1 AND q.label <> 1
        GROUP BY ALL)
SELECT th.doc_id, th.method, CAST(th.n AS BIGINT) AS n, th.contamination, th.threshold, f1.f1, auc.auc
FROM th JOIN f1 USING (doc_id, method) LEFT JOIN auc USING (doc_id, method)
"""


def stored_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared and absolute error of the stored lag-rolling and embedding forecasts."""
    entries = forecasting_entries(first_saves(_docs(spark, folder)))
    per = entries.select(
        "doc_id",
        F.col("e.y_te").alias("y"),
        F.explode(
            F.array(
                F.struct(F.lit("lr").alias("method"), F.col("e.y_pred_lr").alias("p")),
                F.struct(F.lit("emb").alias("method"), F.col("e.y_pred_emb").alias("p")),
            )
        ).alias("m"),
    ).select("doc_id", "y", F.col("m.method").alias("method"), F.col("m.p").alias("p"))
    per = per.where((F.size("y") == F.size("p")) & (F.size("y") > 0))
    rows = per.select("doc_id", "method", F.explode(F.arrays_zip(F.col("y").alias("y"), F.col("p").alias("p"))).alias("z"))
    err = F.col("z.y") - F.col("z.p")
    return rows.groupBy("doc_id", "method").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae")
    )


STORED_FORECAST_ERRORS_SQL = (
    "WITH " + _DOCS_SQL + "\n"
    + "a AS (SELECT doc_id, json_extract(b, '$.forecasting') AS e FROM f WHERE json_extract(b, '$.forecasting') IS NOT NULL),\n"
    + "s AS ("
    + f"SELECT doc_id, 'lr' AS method, {_arr('e', 'y_te')} AS y, {_arr('e', 'y_pred_lr')} AS p FROM a UNION ALL "
    + f"SELECT doc_id, 'emb', {_arr('e', 'y_te')}, {_arr('e', 'y_pred_emb')} FROM a),\n"
    + """pts AS (SELECT doc_id, method, unnest(y) AS y, unnest(p) AS p FROM s WHERE len(y) = len(p) AND len(y) > 0)
SELECT doc_id, method, CAST(count(*) AS BIGINT) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae
FROM pts GROUP BY ALL
"""
)


def results_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of every stored metric per task, method and metric (NaN left out)."""
    rows = metric_rows(first_saves(_docs(spark, folder)))
    good = F.when(~F.isnan("value"), F.col("value"))
    return rows.groupBy("task", "method", "metric").agg(F.count(good).alias("n"), F.avg(good).alias("value"))


RESULTS_SUMMARY_SQL = f"""
SELECT task, method, metric, CAST(count(value) FILTER (WHERE NOT isnan(value)) AS BIGINT) AS n,
       avg(value) FILTER (WHERE NOT isnan(value)) AS value
FROM ({_metric_rows_sql("f")}) GROUP BY ALL
"""


def relative_improvement(spark: SparkSession, folder: str) -> DataFrame:
    """Per forecasting result and method: (1 - mse / ridge mse) * 100."""
    entries = forecasting_entries(first_saves(_docs(spark, folder))).where(F.col("e.raw_mse").isNotNull())
    rows = entries.select(
        "doc_id",
        F.col("e.raw_mse").alias("baseline_mse"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(f"e.{m}_mse").alias("mse")) for m in ("lr", "emb", "shap")])).alias("m"),
    ).where(F.col("m.mse").isNotNull())
    imp = F.when(F.col("baseline_mse") != 0, (F.lit(1.0) - F.col("m.mse") / F.col("baseline_mse")) * 100)
    return rows.select("doc_id", F.col("m.method").alias("method"), F.col("m.mse").alias("mse"), "baseline_mse", imp.alias("improvement"))


RELATIVE_IMPROVEMENT_SQL = (
    "WITH " + _DOCS_SQL + "\n"
    + "a AS (SELECT doc_id, json_extract(b, '$.forecasting') AS e FROM f WHERE json_extract(b, '$.forecasting') IS NOT NULL),\n"
    + "s AS ("
    + " UNION ALL ".join(
        f"SELECT doc_id, '{m}' AS method, {_num('e', m + '_mse')} AS mse, {_num('e', 'raw_mse')} AS baseline_mse FROM a"
        for m in ("lr", "emb", "shap")
    )
    + ")\nSELECT doc_id, method, mse, baseline_mse, CASE WHEN baseline_mse = 0 THEN NULL ELSE (1 - mse / baseline_mse) * 100 END AS improvement\n"
    + "FROM s WHERE mse IS NOT NULL AND baseline_mse IS NOT NULL"
)


def _ranked_importances(spark: SparkSession, folder: str) -> DataFrame:
    entries = importance_entries(first_saves(_docs(spark, folder)))
    rows = entries.select(
        "doc_id", "task", "pos", "n_pruned", F.size("names").alias("n_features"),
        F.posexplode(F.arrays_zip(F.col("names").alias("f"), F.col("imp").alias("i"))).alias("idx", "z"),
    )
    w = Window.partitionBy("doc_id", "task", "pos").orderBy(F.col("z.i").desc(), F.col("idx").desc())
    return rows.select(
        "doc_id",
        "task",
        "pos",
        F.col("z.f").alias("feature"),
        F.col("idx").cast("int").alias("feature_index"),
        F.col("z.i").alias("importance"),
        F.row_number().over(w).cast("int").alias("rank"),
        "n_pruned",
        "n_features",
    )


def pruning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which features each stored pruning kept: the top F - n_pruned by importance."""
    r = _ranked_importances(spark, folder)
    return r.select(
        "doc_id", "task", "pos", "feature", "feature_index", "importance", "rank",
        (F.col("rank") <= F.col("n_features") - F.col("n_pruned")).alias("kept"),
    )


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most important features of every stored importance vector, in rank order."""
    r = _ranked_importances(spark, folder)
    return r.where(F.col("rank") <= TOP_K).select("doc_id", "task", "pos", "rank", "feature", "importance")


_IMPORTANCE_SQL = (
    "WITH " + _DOCS_SQL + f"c AS ({_cls_entries_sql('f')}),\n"
    + "e AS (SELECT doc_id, 'classification' AS task, pos, e FROM c\n"
    + "      UNION ALL SELECT doc_id, 'forecasting', 0, json_extract(b, '$.forecasting') FROM f WHERE json_extract(b, '$.forecasting') IS NOT NULL\n"
    + "      UNION ALL SELECT doc_id, 'anomaly_detection', 0, json_extract(b, '$.anomaly_detection') FROM f WHERE json_extract(b, '$.anomaly_detection') IS NOT NULL),\n"
    + f"g AS (SELECT doc_id, task, pos, json_extract_string(e, '$.feat_names[*]') AS names, {_arr('e', 'shap_importance')} AS imp,\n"
    + "             TRY_CAST(e ->> 'n_pruned' AS BIGINT) AS n_pruned FROM e),\n"
    + "ok AS (SELECT * FROM g WHERE names IS NOT NULL AND imp IS NOT NULL AND n_pruned IS NOT NULL AND len(names) = len(imp)),\n"
    + "x AS (SELECT doc_id, task, pos, n_pruned, len(names) AS nf, unnest(names) AS feature, unnest(imp) AS importance,\n"
    + "             unnest(range(CAST(len(names) AS BIGINT))) AS feature_index FROM ok),\n"
    + "r AS (SELECT *, row_number() OVER (PARTITION BY doc_id, task, pos ORDER BY importance DESC, feature_index DESC) AS rank FROM x)\n"
)

PRUNING_REPORT_SQL = _IMPORTANCE_SQL + """
SELECT doc_id, task, CAST(pos AS INTEGER) AS pos, feature, CAST(feature_index AS INTEGER) AS feature_index, importance,
       CAST(rank AS INTEGER) AS rank, rank <= nf - n_pruned AS kept FROM r
"""

TOP_FEATURES_SQL = _IMPORTANCE_SQL + f"""
SELECT doc_id, task, CAST(pos AS INTEGER) AS pos, CAST(rank AS INTEGER) AS rank, feature, importance FROM r WHERE rank <= {TOP_K}
"""


def best_method(spark: SparkSession, folder: str) -> DataFrame:
    """Per classification entry, the method with the highest stored accuracy (ties: raw, c22, shap)."""
    entries = classification_entries(first_saves(_docs(spark, folder)))
    raw, c22, shap = (F.col(f"e.{m}_acc") for m in ("raw", "c22", "shap"))
    ok = entries.where(
        raw.isNotNull() & c22.isNotNull() & shap.isNotNull() & ~F.isnan(raw) & ~F.isnan(c22) & ~F.isnan(shap)
    )
    best = F.greatest(raw, c22, shap)
    method = F.when(raw == best, "raw").when(c22 == best, "c22").otherwise("shap")
    return ok.select("doc_id", "pos", F.col("e.dataset").alias("dataset"), method.alias("method"), best.alias("best_accuracy"))


BEST_METHOD_SQL = (
    "WITH " + _DOCS_SQL + f"c AS ({_cls_entries_sql('f')}),\n"
    + f"a AS (SELECT doc_id, pos, e ->> 'dataset' AS dataset, {_num('e', 'raw_acc')} AS r, {_num('e', 'c22_acc')} AS c, {_num('e', 'shap_acc')} AS s FROM c)\n"
    + """SELECT doc_id, pos, dataset,
       CASE WHEN r = greatest(r, c, s) THEN 'raw' WHEN c = greatest(r, c, s) THEN 'c22' ELSE 'shap' END AS method,
       greatest(r, c, s) AS best_accuracy
FROM a WHERE r IS NOT NULL AND c IS NOT NULL AND s IS NOT NULL AND NOT isnan(r) AND NOT isnan(c) AND NOT isnan(s)
"""
)


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """The first 200 test points of each stored forecast: actual beside both predictions."""
    entries = forecasting_entries(first_saves(_docs(spark, folder)))
    rows = entries.select(
        "doc_id", "e", F.posexplode(F.slice(F.col("e.y_te"), 1, TRACE_POINTS)).alias("t", "actual")
    )
    return rows.select(
        "doc_id",
        F.col("t").cast("int").alias("t"),
        "actual",
        F.try_element_at(F.col("e.y_pred_lr"), (F.col("t") + 1).cast("int")).alias("pred_lr"),
        F.try_element_at(F.col("e.y_pred_emb"), (F.col("t") + 1).cast("int")).alias("pred_emb"),
    )


FORECAST_VS_ACTUAL_SQL = (
    "WITH " + _DOCS_SQL + "\n"
    + "a AS (SELECT doc_id, json_extract(b, '$.forecasting') AS e FROM f WHERE json_extract(b, '$.forecasting') IS NOT NULL),\n"
    + f"s AS (SELECT doc_id, {_arr('e', 'y_te')} AS y, {_arr('e', 'y_pred_lr')} AS lr, {_arr('e', 'y_pred_emb')} AS emb FROM a),\n"
    + f"""x AS (SELECT doc_id, lr, emb, unnest(y[1:{TRACE_POINTS}]) AS actual, unnest(range(CAST(least(len(y), {TRACE_POINTS}) AS BIGINT))) AS t FROM s)
SELECT doc_id, CAST(t AS INTEGER) AS t, actual, lr[t + 1] AS pred_lr, emb[t + 1] AS pred_emb FROM x
"""
)


INVALID_RESULT_DOCS_SQL = "WITH " + _DOCS_SQL.rstrip().rstrip(",") + """
SELECT doc_id, path, written_at FROM d WHERE NOT json_valid(b)
"""

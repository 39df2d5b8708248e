"""Jobs over handed-in forecast files: checks, summaries, repair, blending,
agreement and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebands.functions.intervals import (interval_iou, is_finite, repair_lower, repair_upper)
from pricebands.session import checkpoint_root
from pricebands.sources.versions import publish
from pricebands.sources.tables import requests, submissions, template

# Fixed blend weights of the four handed-in forecasts.
BLEND_WEIGHTS = {"blend_v1": 0.5, "blend_v2": 0.25, "blend_v3_late": 0.15, "baseline_median": 0.1}


def interval_summary_of(sub: DataFrame) -> DataFrame:
    """Per submission: finite rows and their mean bounds and mean width."""
    ok = is_finite("price_p05") & is_finite("price_p95")
    return sub.groupBy("submission_id").agg(
        F.count_if(ok).alias("rows"),
        F.avg(F.when(ok, F.col("price_p05"))).alias("mean_p05"),
        F.avg(F.when(ok, F.col("price_p95"))).alias("mean_p95"),
        F.avg(F.when(ok, F.col("price_p95") - F.col("price_p05"))).alias("mean_width"))


def interval_summary(spark: SparkSession, root: str) -> DataFrame:
    return interval_summary_of(submissions(spark, root))


def defect_counts(sub: DataFrame, request_ids: DataFrame) -> DataFrame:
    """Per submission: rows, missing request ids, repeated rows, unknown ids,
    non-finite rows and crossed rows, and whether all five are 0.

    Request ids are joined on ``row_id`` (a shuffle join, or a broadcast when
    AQE sees a small side); every count is then one grouped aggregate.
    """
    known = request_ids.select("row_id").withColumn("_known", F.lit(True))
    n_req = request_ids.count()
    tagged = sub.join(known, ["row_id"], "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    fin = is_finite("price_p05") & is_finite("price_p95")
    agg = tagged.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(is_known, F.col("row_id"))).alias("_known_ids"),
        F.count_distinct("row_id").alias("_ids"),
        F.count_if(~is_known).alias("unknown"),
        F.count_if(~fin).alias("non_finite"),
        F.count_if(fin & (F.col("price_p05") > F.col("price_p95"))).alias("crossed"))
    out = agg.select(
        "submission_id", "rows", (F.lit(n_req) - F.col("_known_ids")).alias("missing"),
        (F.col("rows") - F.col("_ids")).alias("repeated"), "unknown", "non_finite", "crossed")
    return out.withColumn("valid", (F.col("missing") == 0) & (F.col("repeated") == 0) &
                          (F.col("unknown") == 0) & (F.col("non_finite") == 0) & (F.col("crossed") == 0))


def validate_submission(spark: SparkSession, root: str) -> DataFrame:
    return defect_counts(submissions(spark, root), requests(spark, root).select("row_id"))


def repair_interval(spark: SparkSession, root: str) -> DataFrame:
    """Every handed-in interval made proper without swapping crossed bounds:
    lower = min(lo, hi - eps), then upper = max(hi, lower + eps). Rows with a
    missing bound keep both bounds (NaN as null)."""
    sub = submissions(spark, root)
    lo = F.nanvl(F.col("price_p05"), F.lit(None).cast("double"))
    hi = F.nanvl(F.col("price_p95"), F.lit(None).cast("double"))
    both = lo.isNotNull() & hi.isNotNull()
    return sub.select("submission_id", "row_id",
                      F.when(both, repair_lower(lo, hi)).otherwise(lo).alias("price_p05"),
                      F.when(both, repair_upper(lo, hi)).otherwise(hi).alias("price_p95"))


def picked_rows(sub: DataFrame) -> DataFrame:
    """One row per (submission, row_id): latest ``submitted_at``, ties to the
    larger price_p05, then price_p95; with a ``counts`` flag for rows whose
    bounds are both finite."""
    w = Window.partitionBy("submission_id", "row_id").orderBy(
        F.col("submitted_at").desc(), F.col("price_p05").desc(), F.col("price_p95").desc())
    return (sub.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
               .withColumn("counts", is_finite("price_p05") & is_finite("price_p95")))


def blend(sub: DataFrame, request_ids: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Weighted sum of the submissions' bounds per request row that has a
    counting row in every weighted submission, then repaired."""
    picked = picked_rows(sub.where(F.col("submission_id").isin(list(weights))))
    picked = picked.where("counts").join(request_ids.select("row_id"), ["row_id"], "left_semi")
    wcol = F.lit(None).cast("double")
    for name, w in weights.items():
        wcol = F.when(F.col("submission_id") == name, F.lit(w)).otherwise(wcol)
    agg = picked.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(wcol * F.col("price_p05")).alias("_lo"),
        F.sum(wcol * F.col("price_p95")).alias("_hi"))
    return agg.where(F.col("_n") == len(weights)).select(
        "row_id", repair_lower("_lo", "_hi").alias("price_p05"), repair_upper("_lo", "_hi").alias("price_p95"))


def blend_submissions(spark: SparkSession, root: str) -> DataFrame:
    return blend(submissions(spark, root), requests(spark, root), BLEND_WEIGHTS)


def agreement(sub: DataFrame, request_ids: DataFrame) -> DataFrame:
    """Mean IoU of each pair of submissions a < b over the request rows both
    cover with a counting row.

    The submissions are pivoted to one row per request id (their names are a
    small collected list), so each pair is a column expression rather than a
    join of rows with each other.
    """
    names = sorted((r[0] for r in sub.select("submission_id").distinct().collect()),
                   key=lambda s: s.encode("utf-8"))
    picked = picked_rows(sub).where("counts").join(request_ids.select("row_id"), ["row_id"], "left_semi")
    wide = picked.groupBy("row_id").pivot("submission_id", names).agg(
        F.first("price_p05").alias("lo"), F.first("price_p95").alias("hi"))
    aggs, pairs = [], []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = F.col(f"`{a}_lo`").isNotNull() & F.col(f"`{b}_lo`").isNotNull()
            k = len(pairs)
            iou = interval_iou(F.col(f"`{a}_lo`"), F.col(f"`{a}_hi`"), F.col(f"`{b}_lo`"), F.col(f"`{b}_hi`"))
            aggs += [F.count_if(both).alias(f"_n{k}"), F.avg(F.when(both, iou)).alias(f"_m{k}")]
            pairs.append((a, b))
    if not pairs:
        return sub.sparkSession.createDataFrame(
            [], "submission_a string, submission_b string, rows long, mean_iou double")
    agg = wide.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("submission_a"), F.lit(b).alias("submission_b"),
                        F.col(f"_n{k}").alias("rows"), F.col(f"_m{k}").alias("mean_iou"))
               for k, (a, b) in enumerate(pairs)]
    return agg.select(F.inline(F.array(*structs)))


def submission_agreement(spark: SparkSession, root: str) -> DataFrame:
    return agreement(submissions(spark, root), requests(spark, root))


def clean_submission(sub: DataFrame, tmpl: DataFrame, submission_id: str) -> DataFrame:
    """One row per template row_id: the submission's picked row when its bounds
    are finite, else the template's placeholders; then repaired."""
    picked = picked_rows(sub.where(F.col("submission_id") == F.lit(submission_id))) \
        .select("row_id", F.col("price_p05").alias("_lo"), F.col("price_p95").alias("_hi"), "counts")
    joined = tmpl.join(picked, ["row_id"], "left")
    use = F.coalesce(F.col("counts"), F.lit(False))
    lo = F.when(use, F.col("_lo")).otherwise(F.col("price_p05"))
    hi = F.when(use, F.col("_hi")).otherwise(F.col("price_p95"))
    return joined.select("row_id", repair_lower(lo, hi).alias("price_p05"),
                         repair_upper(lo, hi).alias("price_p95"))


SUBMISSION = "row_id long, price_p05 double, price_p95 double"


def write_submission_csv(df: DataFrame, out_dir: str) -> DataFrame:
    """Puts ``row_id, price_p05, price_p95`` in force as the version of ``out_dir``, as CSV with a header.

    Returns the written rows, read back.
    """
    path = publish(df.select("row_id", "price_p05", "price_p95"), out_dir,
                   lambda rows, folder: rows.write.option("header", True).csv(folder))
    return df.sparkSession.read.option("header", True).schema(SUBMISSION).csv(path)


def export_submission_to(spark: SparkSession, root: str, out_dir: str,
                         submission_id: str = "blend_v1") -> DataFrame:
    clean = clean_submission(submissions(spark, root), template(spark, root), submission_id)
    return write_submission_csv(clean, out_dir)


def export_submission(spark: SparkSession, root: str, submission_id: str = "blend_v1") -> DataFrame:
    """Writes one handed-in forecast as a clean submission under the shared
    checkpoint folder and returns the written rows."""
    return export_submission_to(spark, root, f"{checkpoint_root(spark)}/submission", submission_id)


# ------------------------------------------------------------ reference SQL

_FIN = ("(price_p05 IS NOT NULL AND isfinite(price_p05) AND price_p95 IS NOT NULL "
        "AND isfinite(price_p95))")

INTERVAL_SUMMARY_SQL = f"""
SELECT submission_id, count(*) FILTER (WHERE {_FIN}) AS rows,
       avg(price_p05) FILTER (WHERE {_FIN}) AS mean_p05, avg(price_p95) FILTER (WHERE {_FIN}) AS mean_p95,
       avg(price_p95 - price_p05) FILTER (WHERE {_FIN}) AS mean_width
FROM interval_submissions GROUP BY submission_id"""

SUBMISSION_DEFECTS_SQL = f"""
WITH s AS (SELECT s.*, r.row_id IS NOT NULL AS known, {_FIN.replace('price_', 's.price_')} AS fin
           FROM interval_submissions s LEFT JOIN (SELECT row_id FROM price_requests) r ON s.row_id = r.row_id),
c AS (SELECT submission_id, count(*) AS rows,
        (SELECT count(*) FROM price_requests) - count(DISTINCT row_id) FILTER (WHERE known) AS missing,
        count(*) - count(DISTINCT row_id) AS repeated, count(*) FILTER (WHERE NOT known) AS unknown,
        count(*) FILTER (WHERE NOT fin) AS non_finite,
        count(*) FILTER (WHERE fin AND price_p05 > price_p95) AS crossed
      FROM s GROUP BY submission_id)
SELECT *, missing = 0 AND repeated = 0 AND unknown = 0 AND non_finite = 0 AND crossed = 0 AS valid FROM c"""

REPAIRED_INTERVALS_SQL = """
WITH s AS (SELECT submission_id, row_id, CASE WHEN isnan(price_p05) THEN NULL ELSE price_p05 END AS lo,
                  CASE WHEN isnan(price_p95) THEN NULL ELSE price_p95 END AS hi FROM interval_submissions)
SELECT submission_id, row_id,
       CASE WHEN lo IS NULL OR hi IS NULL THEN lo ELSE least(lo, hi - 1e-6) END AS price_p05,
       CASE WHEN lo IS NULL OR hi IS NULL THEN hi ELSE greatest(hi, least(lo, hi - 1e-6) + 1e-6) END AS price_p95
FROM s"""

_PICKED = f"""picked AS (SELECT *, {_FIN} AS counts FROM (
  SELECT *, row_number() OVER (PARTITION BY submission_id, row_id
                               ORDER BY submitted_at DESC, price_p05 DESC, price_p95 DESC) AS rn
  FROM interval_submissions) WHERE rn = 1)"""

BLENDED_SUBMISSIONS_SQL = f"""
WITH {_PICKED},
w AS (SELECT * FROM (VALUES ('blend_v1', 0.5), ('blend_v2', 0.25), ('blend_v3_late', 0.15),
                            ('baseline_median', 0.1)) t(submission_id, weight)),
a AS (SELECT p.row_id, sum(w.weight * p.price_p05) AS lo, sum(w.weight * p.price_p95) AS hi
      FROM picked p JOIN w ON p.submission_id = w.submission_id
      WHERE p.counts AND p.row_id IN (SELECT row_id FROM price_requests)
      GROUP BY p.row_id HAVING count(*) = 4)
SELECT row_id, least(lo, hi - 1e-6) AS price_p05, greatest(hi, least(lo, hi - 1e-6) + 1e-6) AS price_p95
FROM a"""


def _agreement_sql() -> str:
    from pricebands.plans.scoring import iou_sql
    return f"""
WITH {_PICKED},
ok AS (SELECT * FROM picked WHERE counts AND row_id IN (SELECT row_id FROM price_requests)),
names AS (SELECT DISTINCT submission_id FROM interval_submissions),
pairs AS (SELECT a.submission_id AS sa, b.submission_id AS sb FROM names a, names b
          WHERE a.submission_id < b.submission_id),
m AS (SELECT x.submission_id AS sa, y.submission_id AS sb, count(*) AS rows,
             avg({iou_sql("x.price_p05", "x.price_p95", "y.price_p05", "y.price_p95")}) AS mean_iou
      FROM ok x JOIN ok y ON x.row_id = y.row_id AND x.submission_id < y.submission_id GROUP BY 1, 2)
SELECT p.sa AS submission_a, p.sb AS submission_b, coalesce(m.rows, 0) AS rows, m.mean_iou
FROM pairs p LEFT JOIN m ON p.sa = m.sa AND p.sb = m.sb"""


SUBMISSION_AGREEMENT_SQL = _agreement_sql()

CLEAN_SUBMISSION_SQL = f"""
WITH {_PICKED},
s AS (SELECT * FROM picked WHERE submission_id = 'blend_v1'),
j AS (SELECT t.row_id, CASE WHEN coalesce(s.counts, false) THEN s.price_p05 ELSE t.price_p05 END AS lo,
             CASE WHEN coalesce(s.counts, false) THEN s.price_p95 ELSE t.price_p95 END AS hi
      FROM submission_template t LEFT JOIN s ON t.row_id = s.row_id)
SELECT row_id, least(lo, hi - 1e-6) AS price_p05, greatest(hi, least(lo, hi - 1e-6) + 1e-6) AS price_p95
FROM j"""

"""Learned scores over request logs: funnel-completion propensity and crawler detection.

Both models follow the same plan, built for logs far larger than memory:

1. **Features** come from grouped aggregates with map-side partial aggregation, never
   from a window over one member's raw events, so a crawler holding a large share of
   all rows is spread over many tasks.  Rhythm is read from per-second counts.
2. The feature table (one row per member-day or per member) is **written** under the
   session's checkpoint folder.  Fitting passes over it many times; reading a written
   table keeps those passes cheap and lets a lost executor recompute nothing upstream.
3. A Spark ML ``Pipeline`` (index and one-hot encode categories, assemble, logistic
   regression) is fitted on a deterministic hash split of members and scores every row.
   Members never straddle the split, so held-out rows measure generalisation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfunnel.operators.funnel import funnel_depth
from eventfunnel.operators.machine import KEYS
from eventfunnel.session import scratch_path

# Share of members held out from fitting (by a hash of the member id).
HOLDOUT_BUCKETS = 5


def member_split(member: Column, buckets: int = HOLDOUT_BUCKETS) -> Column:
    """``'test'`` for about one member in ``buckets``, ``'train'`` for the rest; stable
    across runs and the same for all of a member's rows."""
    return F.when(F.pmod(F.xxhash64(member), F.lit(buckets)) == 0, F.lit("test")).otherwise(F.lit("train"))


@dataclass
class FittedScores:
    """Scores of every row, the fitted pipeline, and held-out quality."""

    scores: DataFrame
    model: PipelineModel
    test_auc: float | None


def _pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str,
              weight: str | None = None) -> Pipeline:
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    stages = []
    if categorical:
        stages += [StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep",
                                 stringOrderType="frequencyDesc"),
                   OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep")]
    stages.append(VectorAssembler(inputCols=[*vec, *numeric], outputCol="features", handleInvalid="keep"))
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01,
                            elasticNetParam=0.0, standardization=True)
    if weight:
        lr = lr.setWeightCol(weight)
    stages.append(lr)
    return Pipeline(stages=stages)


def _fill_categories(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    # a missing attribute is a category of its own
    return df.fillna("(none)", subset=list(categorical))


def _fit_and_score(spark: SparkSession, features: DataFrame, name: str, keys: Sequence[str],
                   categorical: Sequence[str], numeric: Sequence[str], label: str, out_col: str,
                   balance: bool = False, keep: Sequence[str] = ()) -> FittedScores:
    path = scratch_path(spark, name)
    features.write.mode("errorifexists").parquet(path)
    table = _fill_categories(spark.read.parquet(path), categorical)
    train = table.where(F.col("split") == "train")
    weight = None
    if balance:
        # weight each class by the other's share so a rare class is not ignored
        rate = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
        rate = min(max(rate, 1e-6), 1 - 1e-6)
        train = train.withColumn("_w", F.when(F.col(label) == 1, F.lit(1 - rate)).otherwise(F.lit(rate)))
        weight = "_w"
    model = _pipeline(categorical, numeric, label, weight).fit(train)
    scored = model.transform(table)
    prob = vector_to_array(F.col("probability"))[1]
    scores = scored.select(*keys, "split", F.col(label).cast("int").alias(label),
                           prob.alias(out_col), *numeric, *categorical, *keep)
    auc = held_out_auc(scores.where(F.col("split") == "test"), label, out_col)
    return FittedScores(scores, model, auc)


# Score histogram resolution used for the held-out ROC area.
AUC_BINS = 10_000


def held_out_auc(scored: DataFrame, label: str, score: str, bins: int = AUC_BINS) -> float | None:
    """Area under the ROC curve from a histogram of scores in [0, 1].

    The rows are reduced on the cluster to at most ``bins`` counts per class, so only
    the histogram reaches the driver; scores within one bin count as ties, which
    bounds the error by the share of pairs sharing a bin.  None when the rows hold
    only one class.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    hist = (scored.groupBy(b.alias("bin"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
            .collect())
    total_pos = sum(r.pos for r in hist)
    total_neg = sum(r.neg for r in hist)
    if total_pos == 0 or total_neg == 0:
        return None
    area, neg_below = 0.0, 0
    for r in sorted(hist, key=lambda r: r.bin):
        area += r.pos * (neg_below + r.neg / 2)
        neg_below += r.neg
    return area / (total_pos * total_neg)


# -- funnel-completion propensity ---------------------------------------------------

# Minutes after a member-day's first request that count as its early requests.
EARLY_MINUTES = 10


def propensity_features(events: DataFrame, steps: Sequence[str], early_minutes: int = EARLY_MINUTES,
                        device: Sequence[str] = ("mmappid", "phonebrand", "mmchannel")) -> DataFrame:
    """One row per member-day: early-request features, device attributes of its first
    request, and ``completed`` (the funnel's last step was reached that day).

    ``events`` carries the canonical columns plus the ``device`` columns and
    ``has_wifi``.  Early requests are those within ``early_minutes`` of the day's first
    request; steps before the last one are counted among them, the last step is not
    (it is the outcome).
    """
    order = F.struct(F.col("event_time"), F.col("event_name").isNull(), F.col("event_name"))
    first = events.groupBy(*KEYS).agg(
        F.min("event_time").alias("first_time"),
        F.min_by(F.struct(*[F.col(c) for c in device], F.col("has_wifi")), order).alias("d"))
    f = first.select(F.col("group_by").alias("_g"), F.col("ds").alias("_d"), "first_time")
    early = (events.where(~F.col("event_name").eqNullSafe(F.lit(list(steps)[-1]))).join(f, F.col("group_by").eqNullSafe(F.col("_g")) & (F.col("ds") == F.col("_d")))
             .where(F.col("event_time") <= F.col("first_time") + F.make_dt_interval(F.lit(0), F.lit(0),
                                                                                   F.lit(early_minutes)))
             .groupBy(*KEYS).agg(
                 F.count(F.lit(1)).alias("early_requests"),
                 F.count_distinct("event_name").alias("early_paths"),
                 *[F.count_if(F.col("event_name") == s).alias(f"early_step{k + 1}")
                   for k, s in enumerate(list(dict.fromkeys(steps))[:-1])]))
    depth = funnel_depth(events, steps)
    counts = [c for c in early.columns if c not in KEYS]
    out = _join_keys(_join_keys(first, early, "left"), depth, "left")
    return out.select(
        # UTC hour of the day's first request, whatever the session time zone
        *KEYS, F.floor(F.pmod(F.unix_micros("first_time"), F.lit(86_400_000_000)) / F.lit(3_600_000_000))
        .cast("double").alias("first_hour"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in counts],
        *[F.col(f"d.{c}").alias(c) for c in device],
        F.coalesce(F.col("d.has_wifi"), F.lit(False)).cast("double").alias("has_wifi"),
        (F.coalesce(F.col("depth"), F.lit(0)) == len(steps)).cast("int").alias("completed"),
        member_split(F.col("group_by")).alias("split"))


def _join_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on member and day, the null member being one group of its own."""
    r = right.withColumnsRenamed({"group_by": "_g", "ds": "_d"})
    on = F.col("group_by").eqNullSafe(F.col("_g")) & (F.col("ds") == F.col("_d"))
    return left.join(r, on, how).drop("_g", "_d")


def conversion_propensity(spark: SparkSession, events: DataFrame, steps: Sequence[str],
                          early_minutes: int = EARLY_MINUTES) -> FittedScores:
    """Fit P(member-day completes the funnel | early requests, device) and score every
    member-day.  ``scores``: ``group_by, ds, split, completed, p_complete`` and features."""
    feats = propensity_features(events, steps, early_minutes)
    numeric = [c for c in feats.columns
               if c not in ("group_by", "ds", "split", "completed", "mmappid", "phonebrand", "mmchannel")]
    return _fit_and_score(spark, feats, "propensity-features", KEYS, ["mmappid", "phonebrand", "mmchannel"],
                          numeric, "completed", "p_complete")


# -- crawler detection --------------------------------------------------------------

# A user agent that declares itself a robot.
DECLARED_ROBOT = r"(?i)(bot|crawler|spider|slurp)"
# More than this many requests inside one second is a burst.
BURST_PER_SECOND = 20


def crawler_features(events: DataFrame, burst: int = BURST_PER_SECOND) -> DataFrame:
    """One row per known member: request rhythm, path mix and header features, and a
    weak label ``crawler_hint`` (a self-declared robot user agent, or any burst).

    ``events`` carries the canonical columns plus ``useragent``, ``mmdeviceid`` and
    ``has_wifi``.  Rhythm comes from per-second counts and path mix from per-path
    counts, both grouped aggregates that spread a hot member over many tasks.
    """
    known = events.where(F.col("group_by").isNotNull())
    sec = F.floor(F.unix_micros("event_time") / F.lit(1_000_000))
    per_sec = known.groupBy("group_by", sec.alias("sec")).agg(F.count(F.lit(1)).alias("n"))
    rhythm = per_sec.groupBy("group_by").agg(
        F.count(F.lit(1)).alias("active_seconds"), F.max("n").alias("max_per_second"),
        F.count_if(F.col("n") > burst).alias("bursts"), F.avg("n").alias("mean_per_second"),
        (F.max("sec") - F.min("sec")).alias("span_seconds"))
    per_path = known.groupBy("group_by", "event_name").agg(F.count(F.lit(1)).alias("n"))
    mix = per_path.groupBy("group_by").agg(F.count(F.lit(1)).alias("distinct_paths"),
                                           F.max("n").alias("top_path_requests"),
                                           F.sum("n").alias("requests"),
                                           F.sum(F.col("n") * F.log(F.col("n"))).alias("_nlogn"))
    heads = known.groupBy("group_by").agg(
        F.count_if(F.col("useragent").rlike(DECLARED_ROBOT)).alias("robot_agent_requests"),
        F.count_if(F.col("useragent").isNull()).alias("no_agent_requests"),
        F.count_if(F.col("mmdeviceid").isNull()).alias("no_device_requests"),
        F.count_if(F.col("has_wifi")).alias("wifi_requests"),
        F.approx_count_distinct("useragent", 0.05).alias("agents"))
    j = rhythm.join(mix, "group_by").join(heads, "group_by")
    n = F.col("requests").cast("double")
    return j.select(
        "group_by",
        F.col("requests").cast("double").alias("requests"),
        (F.col("requests") / F.col("active_seconds")).alias("mean_per_second"),
        F.log1p(F.col("max_per_second").cast("double")).alias("log_max_per_second"),
        (F.col("bursts") / F.col("active_seconds")).alias("burst_share"),
        (F.col("active_seconds") / F.greatest(F.col("span_seconds") + 1, F.lit(1))).alias("active_share"),
        (F.col("distinct_paths") / n).alias("path_variety"),
        (F.col("top_path_requests") / n).alias("top_path_share"),
        # Shannon entropy of the member's path mix, in nats
        (F.log(n) - F.col("_nlogn") / n).alias("path_entropy"),
        (F.col("no_agent_requests") / n).alias("no_agent_share"),
        (F.col("no_device_requests") / n).alias("no_device_share"),
        (F.col("wifi_requests") / n).alias("wifi_share"),
        F.col("agents").cast("double").alias("agents"),
        ((F.col("robot_agent_requests") * 2 > F.col("requests")) | (F.col("bursts") > 0))
        .cast("int").alias("crawler_hint"),
        member_split(F.col("group_by")).alias("split"))


# Without the burst measures, which the weak label is made from.
CRAWLER_NUMERIC = ("mean_per_second", "active_share", "path_variety",
                   "top_path_share", "path_entropy", "no_agent_share", "no_device_share", "wifi_share", "agents")


def crawler_classifier(spark: SparkSession, events: DataFrame, threshold: float = 0.5) -> FittedScores:
    """Fit a crawler-vs-person model on the weak labels and label every known member.

    ``scores``: ``group_by, split, crawler_hint, p_crawler, is_crawler`` and features.
    The weak label marks only blatant robots; the model generalises from their rhythm,
    path mix and headers, and its score ranks the rest.  Classes are weighted so the
    rare crawlers are not drowned out.
    """
    feats = crawler_features(events)
    fitted = _fit_and_score(spark, feats, "crawler-features", ["group_by"], [], list(CRAWLER_NUMERIC),
                            "crawler_hint", "p_crawler", balance=True, keep=("requests",))
    s = fitted.scores.withColumn("is_crawler", (F.col("p_crawler") >= threshold).cast("int"))
    return FittedScores(s, fitted.model, fitted.test_auc)


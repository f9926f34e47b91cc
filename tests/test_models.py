"""Learned answers: held-out quality on made-up rows with a planted signal, and exact checks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import models


def _made_up_arrivals(spark, n=4000):
    """Invented current records where the match and the gender follow the features."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        visa = float(rng.integers(1, 4))
        age = float(rng.integers(18, 80))
        matched = (visa == 2.0 and age < 50) or rng.random() < 0.05
        gender = "F" if (visa == 1.0) ^ (rng.random() < 0.05) else "M"
        rows.append((i, visa, age, "P" + str(i % 7), "B2" if visa == 2.0 else "WT",
                     "M" if matched else None, gender, 20454.0 + i % 300, "12312016"))
    schema = ("cicid bigint, i94visa double, i94bir double, i94port string, visatype string, "
              "matflag string, gender string, arrdate double, dtaddto string")
    df = spark.createDataFrame(rows, schema)
    return (df.withColumn("i94mode", F.lit(1.0)).withColumn("entdepa", F.lit("G"))
            .withColumn("i94cit", F.lit(101.0)))


def test_departure_match_learns_planted_signal(spark):
    latest = _made_up_arrivals(spark)
    fitted = models.fit_departure_match(models.match_features(latest, latest))
    # 5% of rule-negatives are flipped at random, so a perfect score ties them with the
    # negatives: the best reachable AUC is about (0.172 + 0.041 / 2) / 0.213 = 0.90.
    assert fitted.holdout_metric > 0.85


def test_gender_imputation_beats_majority_on_planted_signal(spark):
    latest = _made_up_arrivals(spark)
    fitted = models.fit_gender(models.gender_features(latest))
    assert fitted.holdout_metric > fitted.baseline_metric + 0.2


def test_gender_output_covers_every_record_once(spark, sf001):
    out = jobs.impute_missing_gender(spark, sf001)
    latest = jobs.latest(spark, sf001)
    assert out.count() == latest.count() == out.select("cicid").distinct().count()
    assert out.where(F.col("gender").isNull()).count() == 0
    missing = latest.where(F.col("gender").isNull()).count()
    assert out.where("imputed").count() == missing


def test_match_scores_only_unmatched_records(spark, sf001):
    out = jobs.predict_departure_match(spark, sf001)
    unmatched = jobs.latest(spark, sf001).where(F.col("matflag").isNull()).count()
    assert out.count() == unmatched
    assert out.where((F.col("match_probability") < 0) | (F.col("match_probability") > 1)).count() == 0


def test_forecast_equals_least_squares_line(spark, sf001):
    series = models.monthly_port_series(jobs.fact(spark, sf001)).collect()
    by_port: dict = {}
    for r in series:
        by_port.setdefault(r.city_code, []).append((r.t, r.arrivals))
    got = {r.city_code: r for r in jobs.forecast_port_arrivals(spark, sf001).collect()}
    assert got.keys() == by_port.keys()
    for port, points in by_port.items():
        points.sort()
        t = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points], dtype=float)
        if len(t) > 1:
            slope, intercept = np.polyfit(t, y, 1)
        else:
            slope, intercept = 0.0, y[0]
        expected = max(0.0, intercept + slope * (t[-1] + 1))
        assert abs(got[port].forecast - expected) < 1e-6 * max(1.0, expected), port


def test_every_city_sits_in_its_nearest_cluster(spark, sf001):
    out = jobs.city_profile_clusters(spark, sf001).toPandas()
    feats = out[models.PROFILE_FEATURES].to_numpy()
    scaled = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    centers = np.array([scaled[out.cluster == k].mean(axis=0) for k in sorted(out.cluster.unique())])
    labels = sorted(out.cluster.unique())
    nearest = [labels[i] for i in np.argmin(((scaled[:, None, :] - centers[None]) ** 2).sum(axis=2), axis=1)]
    agree = np.mean(np.array(nearest) == out.cluster.to_numpy())
    assert agree > 0.97
    assert out.groupby(["city", "state_code"]).size().max() == 1

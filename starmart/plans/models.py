"""Learned and iterative answers: Spark ML pipelines trained and applied in the cluster.

Training data never leaves the executors: feature columns are built with
DataFrame expressions, categorical columns are indexed and one-hot encoded by
Spark ML, and models are fitted with its distributed optimisers.  Train/test
splits use a hash of the record id, so they do not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import mmddyyyy_date, sas_date
from starmart.functions.text import city_key

# Share of records (by hash of cicid) held out for evaluation.
HOLDOUT_SHARE = 0.2


def holdout_flag(key: str = "cicid", seed: int = 11) -> F.Column:
    """True for the evaluation share of rows, chosen by a seeded hash of ``key``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1000)) < int(HOLDOUT_SHARE * 1000)


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    indexed = [f"{c}__idx" for c in columns]
    encoded = [f"{c}__vec" for c in columns]
    stages = [
        StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
    ]
    return stages, encoded


@dataclass
class FittedModel:
    """A fitted pipeline and its score on the held-out records."""

    model: PipelineModel
    holdout_metric: float
    baseline_metric: float


# --- departure matching -------------------------------------------------------------

MATCH_CATEGORIES = ["visatype", "gender", "entdepa", "i94port"]
MATCH_NUMBERS = ["i94mode", "i94visa", "i94bir", "admitted_days", "arrival_month"]

# Days after an arrival from which a missing match counts as final.
SETTLED_AFTER_DAYS = 90


def match_features(latest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Arrival-side features of each current record, and ``label`` = departure matched.

    Departure fields are left out (they are what a match records).  ``settled``
    marks arrivals at least ``SETTLED_AFTER_DAYS`` before the last one in the
    data: only there does a missing match tell that none will come.
    """
    data_end = arrivals.select(F.max(sas_date("arrdate"))).scalar()
    arrival = sas_date("arrdate")
    admitted = mmddyyyy_date("dtaddto")
    return latest.select(
        "cicid",
        (F.col("matflag") == "M").cast("double").alias("label"),
        F.col("matflag").isNull().alias("unmatched"),
        *[F.col(c) for c in MATCH_CATEGORIES],
        F.coalesce(F.col("i94mode"), F.lit(0.0)).alias("i94mode"),
        F.coalesce(F.col("i94visa"), F.lit(0.0)).alias("i94visa"),
        F.coalesce(F.col("i94bir"), F.lit(-1.0)).alias("i94bir"),
        F.coalesce(F.datediff(data_end, arrival) >= SETTLED_AFTER_DAYS, F.lit(False)).alias("settled"),
        F.coalesce(F.datediff(admitted, arrival), F.lit(-1)).cast("double").alias("admitted_days"),
        F.coalesce(F.month(arrival), F.lit(0)).cast("double").alias("arrival_month"),
    ).withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))


def fit_departure_match(features: DataFrame) -> FittedModel:
    """Random forest of ``label`` on the match features (it captures interactions such
    as visa by age), learned from settled records; AUC on held-out settled records."""
    stages, encoded = _categorical_stages(MATCH_CATEGORIES)
    assembler = VectorAssembler(inputCols=encoded + MATCH_NUMBERS, outputCol="features", handleInvalid="keep")
    classifier = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=40, maxDepth=6, seed=3
    )
    pipeline = Pipeline(stages=[*stages, assembler, classifier])
    settled = features.where("settled")
    test = settled.where(holdout_flag())
    model = pipeline.fit(settled.where(~holdout_flag()))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return FittedModel(model, auc, 0.5)


def predict_departure_match(features: DataFrame) -> DataFrame:
    """Probability that each current record still without a match will be matched.

    ``features`` comes from :func:`match_features` and is read several times.
    """
    fitted = fit_departure_match(features)
    scored = fitted.model.transform(features.where(F.col("unmatched")))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "cicid",
        probability.alias("match_probability"),
        (probability >= 0.5).alias("predicted_match"),
        F.lit(fitted.holdout_metric).alias("holdout_auc"),
    )


# --- gender imputation ----------------------------------------------------------------

GENDER_CATEGORIES = ["i94port", "visatype", "i94cit"]
GENDER_NUMBERS = ["i94visa", "i94bir"]


def gender_features(latest: DataFrame) -> DataFrame:
    return latest.select(
        "cicid",
        "gender",
        F.col("i94port"),
        F.col("visatype"),
        F.col("i94cit").cast("string").alias("i94cit"),
        F.coalesce(F.col("i94visa"), F.lit(0.0)).alias("i94visa"),
        F.coalesce(F.col("i94bir"), F.lit(-1.0)).alias("i94bir"),
    )


def fit_gender(features: DataFrame) -> FittedModel:
    """Multinomial logistic regression of recorded gender; held-out accuracy and majority baseline."""
    known = features.where(F.col("gender").isNotNull())
    label = StringIndexer(inputCol="gender", outputCol="label")
    stages, encoded = _categorical_stages(GENDER_CATEGORIES)
    assembler = VectorAssembler(inputCols=encoded + GENDER_NUMBERS, outputCol="features", handleInvalid="keep")
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                                    family="multinomial")
    pipeline = Pipeline(stages=[label, *stages, assembler, classifier])
    train = known.where(~holdout_flag())
    test = known.where(holdout_flag())
    model = pipeline.fit(train)
    accuracy = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(
        model.transform(test)
    )
    majority = train.groupBy("gender").count().orderBy(F.desc("count")).first()["gender"]
    baseline = test.select(F.avg((F.col("gender") == majority).cast("double"))).first()[0]
    return FittedModel(model, accuracy, baseline)


def impute_missing_gender(features: DataFrame) -> DataFrame:
    """Every current record with its gender: as recorded, or predicted where missing.

    ``features`` comes from :func:`gender_features` and is read several times.
    """
    fitted = fit_gender(features)
    labels = fitted.model.stages[0].labels
    predicted = fitted.model.transform(features.where(F.col("gender").isNull()))
    lookup = F.array(*[F.lit(v) for v in labels])
    filled = predicted.select(
        "cicid", F.element_at(lookup, F.col("prediction").cast("int") + 1).alias("gender"), F.lit(True).alias("imputed")
    )
    recorded = features.where(F.col("gender").isNotNull()).select("cicid", "gender", F.lit(False).alias("imputed"))
    return recorded.unionByName(filled).withColumn("holdout_accuracy", F.lit(fitted.holdout_metric))


# --- port forecasts -----------------------------------------------------------------------

def monthly_port_series(fact: DataFrame) -> DataFrame:
    """Arrivals per port and month index (``year * 12 + month - 1``), months without arrivals as 0.

    Each port's series runs from its first month to the last month of the data.
    """
    counts = (
        fact.where(F.col("city_code").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("city_code", (F.col("year") * 12 + F.col("month") - 1).alias("t"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    last = counts.select(F.max("t")).scalar()
    spans = counts.groupBy("city_code").agg(F.min("t").alias("first_t"))
    calendar = spans.select("city_code", F.explode(F.sequence(F.col("first_t"), last)).alias("t"))
    return calendar.join(counts, ["city_code", "t"], "left").select(
        "city_code", "t", F.coalesce(F.col("arrivals"), F.lit(0)).cast("double").alias("arrivals")
    )


def forecast_port_arrivals(fact: DataFrame) -> DataFrame:
    """Next month's arrivals per port from a least-squares line over its monthly history.

    The fit is closed-form from per-port sums, one aggregate with no Python;
    forecasts are floored at zero.
    """
    series = monthly_port_series(fact)
    sums = series.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("arrivals").alias("sy"),
        F.sum(F.col("t") * F.col("arrivals")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.max("t").alias("last_t"),
    )
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denominator).otherwise(
        F.lit(0.0)
    )
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    next_t = F.col("last_t") + 1
    return fitted.select(
        "city_code",
        F.floor(next_t / 12).cast("int").alias("forecast_year"),
        (F.pmod(next_t, F.lit(12)) + 1).cast("int").alias("forecast_month"),
        F.greatest(F.col("intercept") + F.col("slope") * next_t, F.lit(0.0)).alias("forecast"),
        F.col("n").alias("months"),
        "slope",
    )


# --- city profiles ----------------------------------------------------------------------------

PROFILE_FEATURES = ["median_age", "average_household_size", "foreign_born_share"]


def city_profiles(demographics: DataFrame) -> DataFrame:
    """One row per city (normalised name and state) with its three profile figures.

    Figures repeat on every race row, so each is the city's largest value; a
    city missing any figure (or with no population) is left out of clustering.
    """
    per_city = demographics.groupBy(city_key("city").alias("city"), "state_code").agg(
        F.max("median_age").alias("median_age"),
        F.max("average_household_size").alias("average_household_size"),
        F.max("foreign_born").alias("foreign_born"),
        F.max("total_population").alias("total_population"),
    )
    share = F.when(F.col("total_population") > 0, F.col("foreign_born") / F.col("total_population"))
    return per_city.select(
        "city", "state_code", "median_age", "average_household_size", share.alias("foreign_born_share")
    ).dropna(subset=PROFILE_FEATURES)


def city_profile_clusters(demographics: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Cities grouped by k-means over standardised age, household size and foreign-born share."""
    profiles = city_profiles(demographics)
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return model.transform(profiles).select(
        "city", "state_code", *PROFILE_FEATURES, F.col("cluster").cast("int").alias("cluster")
    )

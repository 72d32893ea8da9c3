"""Propensity of a newly assigned client to pay within three weeks, trained on earlier portfolios."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.labels import first_match
from dunlin.functions.numbers import exact_sum
from dunlin.operators.joins import join_on, lookup_join
from dunlin.plans.facts import Facts
from dunlin.stages.calls import CLIENT_DAY, call_counts

OUTCOME_DAYS = 21
RECENT_DEBT_DAYS = 7
TRAIN = "ENTRENA"
WAIT = "ESPERA"
TEST = "PRUEBA"
OPEN = "ABIERTO"

# Feature hashing keeps the model size fixed regardless of category cardinality.
CATEGORICAL_FEATURES = ["segmento_gestion", "servicio", "tipo_fraccionamiento"]
NUM_HASHED_FEATURES = 1024

# Numeric features use comparable scales so that one penalty suits them all. Missing history is imputed as 0.
NUMERIC_FEATURES = {
    "accounts": "ln(accounts)",
    "has_debt": "if(debt > 0, 1, 0)",
    "debt_size": "if(debt BETWEEN 1 AND 1e12, ln(debt / 100), 0)",
    "calls": "log1p(calls) / 2",
    "promises": "log1p(promises)",
}

# Weight of the L2 penalty, in training rows; regularization weakens as the training set grows.
PRIOR_STRENGTH = 5.0

_CASE_KEYS = ["cod_luna", "archivo"]


def build_case_features(facts: Facts) -> DataFrame:
    """Build point-in-time features per client as of the morning its portfolio opened, plus that day's debt file."""
    cases = facts.cases.select(*_CASE_KEYS, "fecha_asignacion", *CATEGORICAL_FEATURES)
    enriched = _with_call_history(cases, facts.calls).join(
        _aggregate_recent_debt(facts.assignments, facts.listings), _CASE_KEYS
    )
    numeric_exprs = (
        f"double(zeroifnull({formula})) AS {name}"
        for name, formula in NUMERIC_FEATURES.items()
    )
    return enriched.selectExpr(
        *_CASE_KEYS, "fecha_asignacion", *CATEGORICAL_FEATURES, *numeric_exprs
    )


def _with_call_history(cases: DataFrame, calls: DataFrame) -> DataFrame:
    daily_calls = (
        calls.groupBy(*CLIENT_DAY)
        .agg(*call_counts())
        .withColumn("cod_luna", F.col("cod_luna").cast("string"))
    )
    call_history = join_on(
        cases,
        daily_calls,
        ["cod_luna"],
        where=F.expr("fecha_gestion < fecha_asignacion"),
    )
    return call_history.groupBy(*cases.columns).agg(
        F.sum("total_gestiones").alias("calls"),
        F.sum("compromisos").alias("promises"),
    )


def _aggregate_recent_debt(assignments: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each case's account count and the mean amount of bills loaded in the days up to its assignment date."""
    daily_debt = listings.groupBy("cod_cuenta", "fecha_proceso").agg(
        exact_sum("monto_exigible").alias("amount"),
        F.count("monto_exigible").alias("listings"),
    )
    accounts = assignments.select("cod_cuenta", *_CASE_KEYS, "fecha_asignacion")
    is_recent = F.date_diff("fecha_asignacion", "fecha_proceso").between(
        0, RECENT_DEBT_DAYS
    )
    return (
        lookup_join(accounts, daily_debt, ["cod_cuenta"], where=is_recent)
        .groupBy(*_CASE_KEYS)
        .agg(
            F.count_distinct("cod_cuenta").alias("accounts"),
            F.try_divide(exact_sum("amount"), F.sum("listings")).alias("debt"),
        )
    )


def label_cases(
    features: DataFrame, payments: DataFrame, train_until: date, today: date
) -> DataFrame:
    """Add the label `pago_21d` and the dataset split `conjunto` to each case.

    To avoid leakage, the test split starts only once all training labels are known. Cases whose three-week outcome
    window is still open have a null label.
    """
    horizon = timedelta(OUTCOME_DAYS)
    assigned_on = F.col("fecha_asignacion")
    if train_until + horizon > today:
        raise ValueError(
            f"training must end at least {OUTCOME_DAYS} days before {today}"
        )
    splits = {
        TRAIN: assigned_on <= train_until,
        OPEN: assigned_on > today - horizon,
        WAIT: assigned_on <= train_until + horizon,
    }
    within_horizon = (
        F.date_diff("fecha_pago", "fecha_ultima_asignacion") <= OUTCOME_DAYS
    )
    payers = payments.filter((F.col("monto_pagado") > 0) & within_horizon)
    payers = payers.selectExpr(
        "cod_luna", "id_archivo_asignacion AS archivo", "true AS pago_21d"
    ).distinct()
    cases = features.join(payers, _CASE_KEYS, "left").withColumn(
        "conjunto", first_match(splits, TEST)
    )
    return cases.withColumn(
        "pago_21d", F.when(F.col("conjunto") != OPEN, F.isnotnull("pago_21d"))
    )


def fit(cases: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the training cases."""
    training = cases.filter(F.col("conjunto") == TRAIN).selectExpr(
        *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "double(pago_21d) AS label"
    )
    # One featureless row per class smooths the base rate and lets the fit succeed when there is no history yet.
    smoothing_rows = cases.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    training = training.unionByName(smoothing_rows, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        regParam=PRIOR_STRENGTH / training.count(), standardization=False, tol=1e-4
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(training))])


def score(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Score each labelled case with its predicted payment probability, `probabilidad`."""
    probability = vector_to_array("probability")[1].alias("probabilidad")
    return model.transform(cases).select(
        *_CASE_KEYS, "conjunto", "pago_21d", probability
    )


def held_out_auc(scores: DataFrame) -> float | None:
    """Return the ROC AUC on the test split, or None unless it contains both classes."""
    test_scores = scores.filter(F.col("conjunto") == TEST).selectExpr(
        "probabilidad", "double(pago_21d) AS label"
    )
    if test_scores.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="probabilidad").evaluate(
        test_scores
    )

"""Named model queries. Fitted models are saved to the configured warehouse, or to a scratch one if none is set."""

import logging
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from dunlin.models import forecast, linkage, propensity, segments
from dunlin.plans.facts import open_facts
from dunlin.plans.run_log import RunLog
from dunlin.settings import DEFAULTS, Settings
from dunlin.sources.scratch import materialize
from dunlin.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def linked_client_groups(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group client ids connected by shared accounts or phones to identify debtors managed under several ids."""
    return linkage.link_clients(
        open_facts(spark, source_dir, settings).raw["asignacion_raw"]
    )


def client_segments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the called clients into five behavioural segments and save the model for assigning new clients."""
    behaviour = materialize(
        segments.aggregate_call_behaviour(open_facts(spark, source_dir, settings).calls)
    )
    model = segments.SegmentModel.fit(behaviour)
    model.save(
        spark,
        Warehouse.open(spark, settings.warehouse_dir).new_version("models/segments"),
    )
    return model.assign(behaviour)


def payment_propensity(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    train_until: date | None = None,
) -> DataFrame:
    """Predict each assigned client's probability of paying within three weeks, to set call priorities.

    By default the model is trained on portfolios opened before last month. Its AUC on later portfolios is logged.
    """
    facts = open_facts(spark, source_dir, settings)
    warehouse = Warehouse.open(spark, settings.warehouse_dir)
    train_until = train_until or _end_of_previous_month(
        _end_of_previous_month(settings.today)
    )
    path = warehouse.new_version("models/propensity")
    with RunLog(warehouse.run_log).step(
        "PROPENSION", settings.today, train_until=train_until, model=path
    ) as outcome:
        features = propensity.build_case_features(facts)
        cases = materialize(
            propensity.label_cases(
                features, facts.traced_payments, train_until, settings.today
            )
        )
        propensity.fit(cases).save(path)
        scores = propensity.score(PipelineModel.load(path), cases)
        outcome.message = f"AUC on {propensity.TEST}: {propensity.held_out_auc(scores)}"
    logger.info("%s, model saved in %s", outcome.message, path)
    return scores


def _end_of_previous_month(day: date) -> date:
    return day.replace(day=1) - timedelta(1)


def collections_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cut_off: date | None = None,
) -> DataFrame:
    """Forecast collections per portfolio type for the 14 days after a cut-off.

    By default the horizon ends today, so that the forecast can be backtested against actual payments.
    """
    cut_off = cut_off or settings.today - timedelta(forecast.HORIZON_DAYS)
    return forecast.forecast_collections(
        open_facts(spark, source_dir, settings).traced_payments, cut_off
    )

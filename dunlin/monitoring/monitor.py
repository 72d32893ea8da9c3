"""Monitoring job that evaluates every alert rule against configured thresholds and writes to one alerts table."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import Period, month_start
from dunlin.monitoring import alerts
from dunlin.plans.facts import Facts
from dunlin.plans.inputs import detect_inputs
from dunlin.plans.loads import (
    ASSIGNMENT_STAGE,
    CONTACT_STAGE,
    DEBT_STAGE,
    PAYMENT_STAGE,
)
from dunlin.quality.checks import MIN_SUCCESS_RATE, too_few_passed
from dunlin.quality.rules import MIN_PAYMENT_COVERAGE_PCT
from dunlin.quality.suites import check_all
from dunlin.reports.calls import GOOD_MAPPING_PCT, homologation_rates, poorly_mapped
from dunlin.sources.scratch import materialize
from dunlin.sources.table import WriteResult, Table, TableSpec

SHIPPED_PROFILES = tuple(
    Path(__file__).with_name("profiles") / name
    for name in ("base.toml", "adjusted.toml")
)

ALERTS = TableSpec(
    "alertas",
    "perfil string, regla string, fecha date, ambito string, valor double, umbral double, mes date",
    partition="mes",
    keys=("perfil", "regla", "fecha", "ambito"),
)


@dataclass(frozen=True)
class Rule:
    """An alert condition evaluated on each row of one of the `Monitor`'s metrics tables.

    Attributes:
        figures: Name of the metrics table.
        raised: Function that builds the alert condition from a threshold.
        value: Metric column reported in the alert. A rule without one has no threshold either.
        limit: Default threshold, which a profile can override.
    """

    figures: str
    raised: Callable[[float | None], Column]
    value: str | None = None
    limit: float | None = None


def _flag_rule(metrics_name: str, flag_col: str) -> Rule:
    return Rule(metrics_name, lambda _: F.col(flag_col))


RULES = {
    "DURACION": Rule(
        "runs", alerts.too_slow, "duracion_maxima", alerts.MAX_RUN_SECONDS
    ),
    "VOLUMEN": Rule(
        "volumes", alerts.unusual_volume, "variacion_pct", alerts.MAX_VOLUME_CHANGE_PCT
    ),
    "CALIDAD": Rule("quality", too_few_passed, "success_rate", MIN_SUCCESS_RATE),
    "RATIO": Rule(
        "debts", alerts.unusual_measurability, "ratio", alerts.MAX_RATIO_CHANGE_PCT
    ),
    "EFECTIVIDAD": Rule(
        "calls",
        alerts.unusual_effectiveness,
        "efectividad",
        alerts.MAX_RATIO_CHANGE_PCT,
    ),
    "HOMOLOGACION": Rule(
        "mappings", poorly_mapped, "pct_homologacion", GOOD_MAPPING_PCT
    ),
    "COBERTURA": Rule(
        "payments", alerts.too_few_traced, "pct_cobertura", MIN_PAYMENT_COVERAGE_PCT
    ),
    "SCORE": Rule(
        "payments", alerts.scores_low, "score_promedio", alerts.MIN_MEAN_SCORE
    ),
    "SIN_ARCHIVOS": _flag_rule("inputs", "alerta_sin_archivos"),
    "SIN_GESTIONES": _flag_rule("inputs", "alerta_sin_gestiones"),
    "SIN_MEDIBLES": _flag_rule("debts", "alerta_sin_medibles"),
    "MEDIBLES_SUBSIGUIENTE": _flag_rule("debts", "alerta_medibles_subsiguiente"),
}


@dataclass(frozen=True)
class Profile:
    """A named set of threshold overrides and rule toggles. Unlisted rules are enabled with their default thresholds."""

    name: str
    limits: Mapping[str, float] = field(default_factory=dict)
    enabled: Mapping[str, bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Fail fast, since a misspelt entry would otherwise be silently ignored.
        for rule, threshold in self.limits.items():
            if rule not in RULES or RULES[rule].limit is None:
                raise ValueError(f"{rule} is no rule with a limit")
            if type(threshold) not in (int, float) or not 0 <= threshold < math.inf:
                raise ValueError(f"the limit of {rule} must be a number, 0 or more")
        for rule, is_enabled in self.enabled.items():
            if rule not in RULES or not isinstance(is_enabled, bool):
                raise ValueError(
                    f"{rule} = {is_enabled!r} is no rule set to true or false"
                )

    @classmethod
    def read(cls, path: str | Path) -> Profile:
        """Load a profile from a TOML file. See `profiles/base.toml` for the available settings."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if not isinstance(config.get("profile"), str) or config.keys() - {
            "profile",
            "limits",
            "enabled",
        }:
            raise ValueError(
                f"{path} must name its profile, and may have only limits and enabled besides"
            )
        return cls(config.pop("profile"), **config)


class Monitor:
    """Evaluates profiles against shared daily metrics. Each metrics table is computed on first use and cached."""

    def __init__(self, facts: Facts, log: DataFrame, history: Period):
        self._facts = facts.shared()
        self._log = log
        self._history = history
        self._computed: dict[str, DataFrame] = {}

    def run(self, profile: Profile, table: Table) -> WriteResult:
        """Evaluate a profile and overwrite its alerts for all dates in an `ALERTS` table."""
        rule_alerts = (
            self._alerts(name, profile)
            for name in RULES
            if profile.enabled.get(name, True)
        )
        return table.replace(
            reduce(DataFrame.union, rule_alerts, table.empty()),
            where=F.col("perfil") == profile.name,
        )

    def _alerts(self, rule_name: str, profile: Profile) -> DataFrame:
        rule = RULES[rule_name]
        metrics = self._figures(rule.figures)
        threshold = profile.limits.get(rule_name, rule.limit)
        date_col = next(column for column, dtype in metrics.dtypes if dtype == "date")
        scope_cols = [
            column
            for column in ("stage_name", "canal_origen")
            if column in metrics.columns
        ]
        # Conditions use window functions over preceding days, so evaluate them before filtering.
        return (
            metrics.withColumn("is_raised", rule.raised(threshold))
            .filter("is_raised")
            .select(
                F.lit(profile.name),
                F.lit(rule_name),
                date_col,
                F.coalesce(*scope_cols, F.lit("GENERAL")),
                F.expr(f"double({rule.value or 'NULL'})"),
                F.lit(threshold).cast("double"),
                month_start(date_col),
            )
        )

    def _figures(self, name: str) -> DataFrame:
        facts = self._facts
        builders = {
            "runs": lambda: alerts.check_run_duration(self._log),
            "volumes": lambda: staged_volumes(facts),
            "quality": lambda: check_all(facts).withColumn("fecha", F.lit(facts.today)),
            "debts": lambda: alerts.debt_measurability(facts.debts),
            "calls": lambda: alerts.daily_effectiveness(facts.calls),
            "mappings": lambda: homologation_rates(facts.homologate(facts.calls)),
            "payments": lambda: alerts.payment_attribution(
                facts.received_payments, facts.payments
            ),
            "inputs": lambda: detect_inputs(facts, self._history),
        }
        if name not in self._computed:
            self._computed[name] = materialize(builders[name]())
        return self._computed[name]


def staged_volumes(facts: Facts) -> DataFrame:
    """Run `alerts.check_row_volume` on the daily row counts of the four stages."""
    daily_counts = {
        ASSIGNMENT_STAGE: facts.assignments.groupBy("fecha_asignacion").count(),
        DEBT_STAGE: facts.debts.groupBy("fecha_proceso").count(),
        CONTACT_STAGE: facts.contact_days()
        .groupBy("fecha_gestion")
        .sum("total_gestiones"),
        PAYMENT_STAGE: facts.traced_payments.groupBy("fecha_pago").count(),
    }
    return alerts.check_row_volume(daily_counts)

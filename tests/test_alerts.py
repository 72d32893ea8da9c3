"""Test each alert at and just beyond its threshold against hand-computed values."""

from dunlin.monitoring import alerts, queries
from tests.feeds import at, make_call, feb


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_duration_alert_fires_only_above_thirty_minutes(spark):
    runs = [(1, "SUCCESS", 1800.0), (1, "INICIADO", 9000.0)]
    runs += [(2, "ERROR", 1801.0), (2, "SUCCESS", 1.0), (2, "ERROR", None)]
    run_log_df = spark.createDataFrame(
        [("PAGOS", at(feb(day), 0), status, seconds) for day, status, seconds in runs],
        "stage_name string, registrado_el timestamp, status string, duration_seconds double",
    )
    actual = values(
        alerts.check_run_duration(run_log_df),
        "fecha",
        "ejecuciones",
        "duracion_promedio",
        "alerta",
    )
    assert actual == [(feb(1), 1, 1800, False), (feb(2), 2, 901, True)]


def test_volume_alert_compares_against_historical_mean(spark):
    counts_df = spark.createDataFrame(
        [(feb(1), 100), (feb(2), 150), (feb(5), 62), (feb(6), 157)],
        "day date, rows long",
    )
    assert values(
        alerts.check_row_volume({"DEUDAS": counts_df}),
        "fecha",
        "promedio_historico",
        "alerta",
    ) == [
        (feb(1), None, False),
        (feb(2), 100, False),
        (feb(5), 125, True),
        (feb(6), 104, True),
    ]


def test_effectiveness_alert_fires_only_above_thirty_percent_deviation(spark, feeds):
    effective_calls_by_day = {1: 10, 2: 13, 3: 8}
    calls = [
        make_call("1", feb(day), management="SI" * (i < count))
        for day, count in effective_calls_by_day.items()
        for i in range(20)
    ]
    result = queries.alert_contact_effectiveness(
        spark, feeds(contactos_bot=calls).source_dir
    )
    assert values(
        result, "fecha_gestion", "efectividad", "efectividad_historica", "alerta"
    ) == [
        (feb(1), 0.5, None, False),
        (feb(2), 0.65, 0.5, False),
        (feb(3), 0.4, 0.575, True),
    ]


def test_debt_measurability_uses_separate_baselines_for_opening_and_other_days(spark):
    rows = [
        (1, "APERTURA", True),
        (2, "SUBSIGUIENTE", False),
        (3, "SUBSIGUIENTE", True),
        (4, "APERTURA", False),
    ]
    debts_df = spark.createDataFrame(
        [
            (feb(day), at(feb(day)), activation_type, is_measurable)
            for day, activation_type, is_measurable in rows
        ],
        "fecha_proceso date, creado_el timestamp, tipo_activacion string, es_medible boolean",
    )
    alert_columns = (
        "alerta_sin_medibles",
        "alerta_medibles_subsiguiente",
        "alerta_ratio",
    )
    assert values(
        alerts.debt_measurability(debts_df),
        "fecha_proceso",
        "ratio_historico",
        *alert_columns
    ) == [
        (feb(1), None, False, False, False),
        (feb(2), None, False, False, False),
        (feb(3), 0, False, True, True),
        (feb(4), 1, True, False, True),
    ]


def test_payment_coverage_and_score_alerts_at_thresholds(spark):
    received_df = spark.createDataFrame(
        [(feb(1),)] * 10 + [(feb(2),)] * 2 + [(feb(3),)], "fecha_pago date"
    )
    scores = [(feb(1), 0.2)] * 9 + [(feb(2), 0.2), (feb(2), 0.4)]
    staged_df = spark.createDataFrame(
        scores, "fecha_pago date, efectividad_atribucion double"
    )
    result = alerts.payment_attribution(received_df, staged_df)
    assert values(
        result,
        "fecha_pago",
        "pct_cobertura",
        "score_promedio",
        "alerta_cobertura",
        "alerta_score",
    ) == [
        (feb(1), 90, 0.2, False, True),
        (feb(2), 100, 0.3, False, False),
        (feb(3), 0, None, True, False),
    ]

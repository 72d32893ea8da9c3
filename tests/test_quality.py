"""Inject a violation for each data quality check to verify that it can fail as well as pass."""

import pytest
from pyspark.sql import functions as F

from dunlin.quality import intake, rules
from dunlin.quality.checks import evaluate, exactly_one, no_rows_where
from dunlin.sources.raw import RawInputs
from tests.feeds import feb


def run_checks_with_injected_errors(spark, checks, valid_row, errors):
    """Count violations per check on a valid row plus one modified copy per error; `{n}` expands to the row index."""
    rows = [{**valid_row, **overrides} for overrides in [{}, *errors]]
    values = [
        [v.format(n=n) if isinstance(v, str) else v for v in row.values()]
        for n, row in enumerate(rows)
    ]
    results = evaluate(spark.createDataFrame(values, list(valid_row)), checks).collect()
    violation_counts = {result.test_name: result.violaciones for result in results}
    return [violation_counts[check.name] for check in checks]


def test_every_delivery_check_can_fail(spark):
    valid_row = {
        "cod_luna": "1",
        "cod_cuenta": "{n}",
        "archivo_entregado": "P.txt",
        "archivo": "P",
        "servicio": "MOVIL",
        "segmento_gestion": "AL VCTO",
        "objetivo_recupero": 0.15,
        "categoria_vencimiento": "VENCIDO",
    }
    errors = [
        {"cod_cuenta": "0"},
        {"objetivo_recupero": 1.5},
        {"categoria_vencimiento": "?"},
    ]
    errors += [
        {column: None}
        for column in ("cod_luna", "servicio", "segmento_gestion", "archivo")
    ]
    assert (
        run_checks_with_injected_errors(
            spark, rules.delivery_checks(), valid_row, errors
        )
        == [1] * 7
    )


def test_every_debt_check_can_fail(spark):
    valid_row = {
        "fecha_deuda": feb(2),
        "fecha_trandeuda": feb(3),
        "archivo_cartera": "P",
        "es_gestionable": True,
        "es_medible": False,
        "con_calendario": False,
        "monto_exigible": 0.0,
        "monto_gestionable": 0.0,
        "monto_medible": 0.0,
        "tipo_activacion": "APERTURA",
    }
    errors = [
        {"es_medible": True, "con_calendario": True},
        {"monto_medible": 5.0},
        {"es_medible": True, "fecha_trandeuda": feb(2)},
        {"tipo_activacion": "?"},
        {"archivo_cartera": None},
        {"monto_exigible": -1.0, "monto_gestionable": None},
    ]
    assert (
        run_checks_with_injected_errors(spark, rules.debt_checks(), valid_row, errors)
        == [1] * 7
    )


def test_every_contact_check_can_fail(spark):
    valid_row = {
        "cod_luna": "{n}",
        "archivo_cartera": "P",
        "fecha_gestion": feb(2),
        "canal_origen": "BOT",
        "secuencia_gestion": 1,
        "es_primera_gestion_dia": True,
        "es_gestion_medible": False,
        "tiene_asignacion": False,
        "tiene_deuda": False,
        "dia_semana": "Monday",
        "operador_final": "SISTEMA_BOT",
        "management_original": "X",
        "grupo_respuesta": "TITULAR",
        "es_compromiso": False,
        "monto_compromiso": 0.0,
    }
    errors = [
        {"cod_luna": "0", "es_primera_gestion_dia": False},
        {"canal_origen": "?"},
        {"secuencia_gestion": 0},
        {"es_primera_gestion_dia": False},
        {"es_gestion_medible": True},
        {"dia_semana": "lunes"},
        {"operador_final": "?"},
        {"grupo_respuesta": "X"},
        {"grupo_respuesta": "X", "canal_origen": "HUMANO"},
        {"es_compromiso": True},
    ]
    assert (
        run_checks_with_injected_errors(
            spark,
            rules.contact_checks() + rules.homologation_checks(),
            valid_row,
            errors,
        )
        == [1] * 10
    )


def test_every_payment_check_can_fail(spark):
    valid_row = {
        "nro_documento": "{n}",
        "fecha_pago": feb(3),
        "is_staged": True,
        "monto_pagado": 1.0,
        "monto_compromiso": 1.0,
        "fecha_gestion_atribuida": feb(2),
        "canal_atribuido": "BOT",
        "tiene_gestion_previa": True,
        "dias_entre_gestion_y_pago": 1,
        "fecha_compromiso": feb(3),
        "es_pago_con_pdp": True,
        "pdp_estaba_vigente": True,
        "pago_es_puntual": True,
        "efectividad_atribucion": 1.0,
        "tipo_pago": "PUNTUAL",
        "categoria_efectividad": "ALTA",
    }
    errors = [
        {"nro_documento": "0"},
        {"efectividad_atribucion": 1.1},
        {"tipo_pago": "?"},
        {"categoria_efectividad": "?"},
        {"canal_atribuido": "SIN_GESTION_PREVIA"},
        {"dias_entre_gestion_y_pago": None},
        {"es_pago_con_pdp": False},
        {"monto_compromiso": 0.0},
    ]
    unstaged_payments = [{"is_staged": None}] * 11
    assert (
        run_checks_with_injected_errors(
            spark, rules.payment_checks(), valid_row, errors + unstaged_payments
        )
        == [1] * 10
    )


def test_violations_within_tolerance_only_warn(spark):
    checks = [
        no_rows_where(f"below_{count}", f"id < {count}", tolerated=9)
        for count in (0, 1, 9, 10)
    ]
    assert [row.resultado for row in evaluate(spark.range(20), checks).collect()] == [
        "PASS",
        "WARN",
        "WARN",
        "FAIL",
    ]


def test_evaluate_rejects_non_nested_grouping_keys(spark):
    with pytest.raises(ValueError, match="nested"):
        evaluate(
            spark.range(1), [exactly_one("one", ["a"]), exactly_one("other", ["b"])]
        )


def test_rejected_rows_are_quarantined_unchanged(spark, messy_dir, tmp_path):
    raw = RawInputs(spark, messy_dir)
    counts = intake.quarantine(raw, raw["calendario"], str(tmp_path))
    rejected_counts = dict(
        counts.filter(F.col("motivo") != intake.ACCEPTED)
        .groupBy("tabla")
        .sum("filas")
        .collect()
    )
    for name in intake.VALIDATED_FEEDS:
        quarantined_df = spark.read.parquet(str(tmp_path / name))
        assert quarantined_df.count() == rejected_counts[name]
        assert quarantined_df.drop("motivo").exceptAll(raw[name]).isEmpty()

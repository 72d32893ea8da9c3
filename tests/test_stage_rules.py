"""Test the staging business rules against hand-computed expected results."""

from datetime import date

import pytest

from dunlin.functions.dates import Period
from dunlin.plans.facts import Facts
from dunlin.stages.contacts import stage_contacts
from dunlin.stages.debts import with_listing_dates
from tests.feeds import (
    at,
    make_call,
    debt,
    make_assignment,
    feb,
    make_portfolio,
    make_payment,
)


@pytest.fixture
def facts_of(feeds):
    return lambda **feed_rows: Facts(feeds(**feed_rows), today=feb(28))


def index_by_first_column(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select(*columns).collect()}


def test_portfolio_states(facts_of):
    calendar = [
        make_portfolio("closed", feb(2), fecha_cierre=feb(28)),
        make_portfolio("open-ended", feb(2)),
        make_portfolio("overdue", feb(2), fecha_cierre_planificada=feb(25)),
        make_portfolio("closing", feb(2), fecha_cierre=date(2026, 3, 5)),
        make_portfolio("running", feb(28), fecha_cierre_planificada=date(2026, 3, 27)),
    ]
    derived_calendar = facts_of(calendario=calendar).derived_calendar
    assert index_by_first_column(
        derived_calendar,
        "archivo",
        "estado_cartera",
        "dias_gestion",
        "dias_para_cierre",
    ) == {
        "closed": ("CERRADA", 20, 0),
        "open-ended": ("PENDIENTE_FECHA_CIERRE", 31, -1),
        "overdue": ("VENCIDA", 18, 3),
        "closing": ("PROXIMA_A_CERRAR", 24, 4),
        "running": ("ACTIVA", 20, 20),
    }


def test_debt_date_is_parsed_from_filename(feeds):
    expected = {
        "TRAN_DEUDA_1902.txt": (feb(19),),
        "copy TRAN_DEUDA_31122025": (date(2026, 12, 31),),
        "tran_deuda_1902.txt": (feb(20),),
        "TRAN_DEUDA_2902.txt": (None,),
        "TRAN_DEUDA_0113.txt": (None,),
    }
    raw = feeds(
        tran_deuda_raw=[
            debt("A", "B", feb(20), archivo=filename) for filename in expected
        ]
    )
    assert (
        index_by_first_column(
            with_listing_dates(raw["tran_deuda_raw"]), "archivo", "fecha_deuda"
        )
        == expected
    )


def test_debt_is_measurable_only_on_portfolio_measurement_date(facts_of):
    facts = facts_of(
        calendario=[make_portfolio("P", feb(10), fecha_trandeuda=feb(11))],
        asignacion_raw=[make_assignment("1", "A", "P")],
        tran_deuda_raw=[
            debt("A", "before", feb(9)),
            debt("A", "measured", feb(11)),
            debt("A", "after", feb(12)),
            debt("X", "unassigned", feb(11)),
        ],
    )
    assert index_by_first_column(
        facts.debts, "nro_documento", "es_gestionable", "es_medible", "monto_medible"
    ) == {
        "before": (False, False, 0),
        "measured": (True, True, 100),
        "after": (True, False, 0),
        "unassigned": (False, False, 0),
    }


def test_account_has_one_row_per_debt_date_with_as_of_portfolio(facts_of):
    january_31 = date(2026, 1, 31)
    facts = facts_of(
        calendario=[
            make_portfolio("P", feb(1), fecha_trandeuda=feb(1)),
            make_portfolio("Q", feb(10), fecha_trandeuda=feb(11)),
        ],
        asignacion_raw=[make_assignment("1", "A", "P"), make_assignment("2", "A", "Q")],
        tran_deuda_raw=[
            *(
                debt("A", bill, day)
                for bill in "BC"
                for day in (january_31, feb(1), feb(9), feb(10))
            ),
            debt("A", "late", feb(13), archivo="TRAN_DEUDA_1102.txt"),
        ],
    )

    def collect_sorted(df):
        return sorted(
            map(
                tuple,
                df.select(
                    "fecha_deuda", "cod_luna", "archivo_cartera", "es_medible"
                ).collect(),
            )
        )

    expected = [
        (january_31, None, None, False),
        (feb(1), "1", "P", True),
        (feb(9), "1", "P", False),
        (feb(10), "2", "Q", False),
        (feb(11), "2", "Q", True),
    ]
    assert (
        collect_sorted(facts.debt_sightings())
        == collect_sorted(facts.sightings_and_payments()[0])
        == expected
    )
    assert (
        collect_sorted(facts.debt_sightings(Period(feb(9), feb(11)), hindsight=False))
        == expected[2:4]
    )


def test_best_call_is_selected_per_portfolio_and_channel(facts_of):
    facts = facts_of(
        calendario=[
            make_portfolio("P", feb(2)),
            make_portfolio("Q", feb(3)),
            make_portfolio("over", feb(2), fecha_cierre=feb(9)),
        ],
        asignacion_raw=[
            make_assignment("1", account, portfolio)
            for account, portfolio in zip("ABCD", ["P", "P", "Q", "over"])
        ],
        contactos_bot=[
            make_call("1", feb(10), 9, weight=-960),
            make_call("1", feb(10), 10, weight=-50),
        ],
        contactos_humano=[
            make_call("1", feb(10), 11, weight=15),
            make_call("1", feb(10), 12, weight=15, monto_compromiso=5.0),
        ],
    )
    contacts = stage_contacts(
        facts.calls, facts.cases, facts.debt_sightings()
    ).collect()
    best_calls = [
        row
        for row in contacts
        if row.es_mejor_gestion_bot_dia or row.es_mejor_gestion_humano_dia
    ]
    assert len(contacts) == 8
    assert sorted(
        (row.archivo_cartera, row.canal_origen, row.secuencia_gestion)
        for row in best_calls
    ) == [
        ("P", "BOT", 2),
        ("P", "HUMANO", 2),
        ("Q", "BOT", 2),
        ("Q", "HUMANO", 2),
    ]


def test_payments_are_scored_against_latest_call(facts_of):
    # Maps each client to (call day, promised payment day). All clients pay on the 20th.
    calls = {
        "1": (15, 20),
        "2": (15, 17),
        "3": (10, 13),
        "4": (15, 22),
        "5": (13, None),
        "6": (10, 12),
        "7": (21, 21),
    }
    facts = facts_of(
        calendario=[make_portfolio("P", feb(2))],
        asignacion_raw=[make_assignment(client, client, "P") for client in calls],
        tran_deuda_raw=[
            debt(client, client, feb(day)) for client in calls for day in (2, 3)
        ],
        contactos_bot=[
            make_call(client, feb(5), compromiso="SI", fecha_compromiso=at(feb(20)))
            for client in "123456"
        ],
        contactos_humano=[
            make_call(
                client,
                feb(day),
                monto_compromiso=due_day and 10.0,
                fecha_compromiso=due_day and feb(due_day),
            )
            for client, (day, due_day) in calls.items()
        ],
        pagos_raw=[
            make_payment(client, feb(20), amount)
            for client in calls
            for amount in (0.1, 0.2)
        ],
    )
    columns = [
        "monto_pagado",
        "efectividad_atribucion",
        "tipo_pago",
        "categoria_efectividad",
        "pdp_estaba_vigente",
    ]
    assert index_by_first_column(facts.payments, "cod_luna", *columns) == {
        "1": (0.3, 1.0, "PUNTUAL", "ALTA", True),
        "2": (0.3, 0.8, "TARDIO_PDP", "ALTA", True),
        "3": (0.3, 0.6, "TARDIO_PDP", "MEDIA", True),
        "4": (0.3, 0.8, "TARDIO_PDP", "ALTA", False),
        "5": (0.3, 0.4, "POST_GESTION", "MEDIA", False),
        "6": (0.3, 0.2, "POST_GESTION", "BAJA", False),
        "7": (0.3, 0.0, "ESPONTANEO", "SIN_ATRIBUCION", False),
    }

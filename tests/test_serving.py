"""Tests for serving staged tables to consumers through persistent views and single-client lookups."""

import re

import pytest

from dunlin.functions.dates import Period
from dunlin.plans.loads import Loader
from dunlin.reports.views import DASHBOARD_VIEW, publish_views
from tests.feeds import (
    at,
    make_call,
    debt,
    make_assignment,
    feb,
    make_portfolio,
    make_payment,
)
from tests.support import get_file_mtimes


def test_dashboard_view_is_visible_across_sessions_and_reflects_later_loads(
    spark, loader_of, warehouse
):
    raw = loader_of(
        calendario=[make_portfolio("Temprana", feb(2))],
        asignacion_raw=[make_assignment("1", "A", "Temprana", min_vto=feb(8))],
        tran_deuda_raw=[debt("A", "B", feb(2))],
        contactos_bot=[
            make_call("1", day, compromiso="SI", fecha_compromiso=at(feb(2)))
            for day in (feb(2), feb(4))
        ],
        pagos_raw=[make_payment("B", feb(3))],
    ).raw
    loader = Loader(raw, warehouse, feb(28), from_raw=True, closes=False)

    def read_dashboard():
        mtimes_before_read = get_file_mtimes(warehouse.root)
        view = spark.newSession().table(DASHBOARD_VIEW)
        rows = sorted(
            view.select("dia_calendario", "vencimiento", "tasa_cierre").collect()
        )
        assert get_file_mtimes(warehouse.root) == mtimes_before_read
        return rows

    loader.contacts(Period.day(feb(2)))
    publish_views(warehouse, feb(28))
    assert read_dashboard() == [(feb(2), "VCTO_09", 0)]
    loader.contacts(Period.day(feb(4)))
    loader.payments(Period.day(feb(3)))
    assert read_dashboard() == [(feb(2), "VCTO_09", 100), (feb(4), "VCTO_05", 0)]

    warehouse.contacts.delete(Period.day(feb(2)))
    mtimes_before_publish = get_file_mtimes(warehouse.root)
    publish_views(warehouse, feb(28))
    assert (
        read_dashboard() == [(feb(4), "VCTO_05", 0)]
        and get_file_mtimes(warehouse.root) == mtimes_before_publish
    )
    publish_views(warehouse, feb(28).replace(month=6))
    assert read_dashboard() == []

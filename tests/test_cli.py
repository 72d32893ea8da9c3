import pytest

from dunlin.catalog import get_named_queries
from dunlin.cli import main
from dunlin.streaming.jobs import LIVE_DEBTS
from dunlin.streaming.live import LiveTable
from tests.feeds import at, debt, feb, write_feed


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_named_queries())


def test_load_requires_source_and_warehouse_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["daily"])
    assert "needs --source and --warehouse" in capsys.readouterr().err


def test_stream_processes_backlog_and_resumes_from_checkpoint(
    spark, warehouse, tmp_path
):
    command = [
        "--source",
        "unused",
        "--warehouse",
        warehouse.root,
        "stream",
        "debts",
        "--landing",
        str(tmp_path),
    ]
    for hour, amount in [(9, 20.0), (8, 10.0)]:
        version = debt("A", "B", feb(2), amount, creado_el=at(feb(2), hour))
        write_feed(
            tmp_path / "tran_deuda_raw" / f"{hour}.parquet", "tran_deuda_raw", [version]
        )
        assert main(command) == 0
    assert LiveTable(warehouse, LIVE_DEBTS).read().select(
        "monto_exigible", "ultimo_lote"
    ).collect() == [(20.0, 1)]

"""Tests for the command-line interface."""

import csv
import json

import pytest

from tillhouse import cli
from tillhouse.marts.today import TODAY_SALES
from tillhouse.sources.tables import ORDERS


@pytest.fixture
def run(warehouse, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: warehouse.spark)

    def run_command(*arguments):
        cli.main(
            [
                "--warehouse",
                warehouse.root.uri,
                "--source",
                warehouse.source.uri,
                *arguments,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_partial_sync_prints_counters(run, warehouse):
    assert (
        json.loads(run("sync", "--only", "catalog", "--branches", "1", "99"))[
            "dim_products"
        ]
        > 0
    )
    assert not warehouse.is_written(ORDERS)


def test_refresh_today_writes_today_sales(run, warehouse):
    assert run("refresh-today") == "rebuilt 2025-06-18\n"
    assert warehouse.is_written(TODAY_SALES.table)


def test_report_prints_table_or_exports_csv(run, tmp_path):
    assert "10 North" in run("report", "revenue_by_branch")
    run(
        "report",
        json.dumps({"subject": "payments", "limit": 3}),
        "--csv",
        str(tmp_path / "payments.csv"),
    )
    with open(tmp_path / "payments.csv", encoding="utf-8-sig") as file:
        assert [list(row) for row in csv.DictReader(file)] == [
            ["business_date", "payments"]
        ] * 3


def test_invalid_report_request_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit):
        run("report", '{"subject": "weather"}')
    assert "unknown subject 'weather'" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "heading"),
    [
        (("dashboard", "--date-from", "2025-06-01"), "weighted_delivery_minutes"),
        (("segment", "ролл", "--comparison", "gte"), "guest_name"),
        (("check",), "rounding_allowance"),
        (("prune", "--days", "3"), "keep_latest"),
    ],
)
def test_command_prints_table(run, arguments, heading):
    assert heading in run(*arguments)

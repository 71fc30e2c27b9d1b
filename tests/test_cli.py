"""End-to-end CLI tests, from publishing orders to reading the dashboard."""

from unittest.mock import patch

import pytest

from txlens.cli import get_query_catalogue, main
from txlens.jobs.results import LifetimeTable, history_table


@pytest.fixture
def run(spark, configure):
    """Return a CLI runner that uses the test session; `configure` reverts any config changes it makes."""

    def run_command(*args, **options):
        main([*args, *(f"--{name}={value}" for name, value in options.items())])

    return run_command


def test_published_orders_appear_in_dashboard(
    spark, run, awkward_dir, tmp_path, capsys
):
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "output"
    paths = {
        "orders": f"{awkward_dir}/payment_orders.parquet",
        "accounts": f"{awkward_dir}/accounts.parquet",
    }
    run("publish", folder=feed_dir, **paths)
    run(
        "monitor",
        "--once",
        folder=feed_dir,
        output=output_dir,
        checkpoint=tmp_path / "checkpoint",
    )
    run("dashboard", output=output_dir, clock="2025-03-09T09:00:00")

    published_count = spark.read.text(str(feed_dir)).count()
    assert history_table(spark, str(output_dir)).read().count() == published_count > 0
    assert (
        LifetimeTable(spark, str(output_dir))
        .read()
        .groupBy()
        .sum("tx_count")
        .first()[0]
        == 2 * published_count
    )
    stdout = capsys.readouterr().out
    assert all(
        word in stdout
        for word in ("FRAUD", "last_seen", "3mo_received_distinct", "window_detail")
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    ("command", "needs", "table"),
    [
        ("stream-history", (), "tx_history"),
        ("stream-windows", (), "windowed_3mo"),
        ("stream-lifetime", (), "lifetime"),
        ("stream-dedupe", (), "unique_transfers"),
        ("stream-onward", (), "onward_transfers"),
        ("stream-alerts", ("accounts",), "alerts"),
        ("stream-balances", ("accounts", "history"), "balances"),
        ("stream-scores", ("model",), "fraud_scores"),
    ],
)
def test_standalone_stream_writes_output_table(
    spark, run, awkward_dir, tmp_path, command, needs, table
):
    paths = {
        "accounts": f"{awkward_dir}/accounts.parquet",
        "history": f"{awkward_dir}/tx_history.parquet",
    }
    paths["model"] = tmp_path / "model"
    if "model" in needs:
        run("train", **paths)
    feed_options = {
        "folder": f"{awkward_dir}/feed_records.parquet",
        "format": "parquet",
    }
    inputs = {name: paths[name] for name in needs}
    run(
        command,
        "--once",
        output=tmp_path,
        checkpoint=tmp_path / "checkpoint",
        **feed_options,
        **inputs,
    )
    assert not spark.streams.active
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(str(tmp_path / table))
        .count()
        > 0
    )


def test_backfill_restate_and_export_print_table_summaries(
    run, awkward_dir, tmp_path, capsys
):
    run("backfill", history=f"{awkward_dir}/tx_history.parquet", output=tmp_path)
    assert "windowed_3mo" in capsys.readouterr().out
    run("restate", output=tmp_path)
    assert "updated" in capsys.readouterr().out
    run("export", output=tmp_path, target=tmp_path / "export")
    assert "windowed_3mo" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-late-windows", "windowed_3h"),
        ("stream-stateful-windows", "windowed_3h"),
        ("stream-recent-users", "recent_users"),
    ],
)
def test_stream_without_static_inputs_writes_output_table(
    spark, run, awkward_dir, tmp_path, command, table
):
    feed_options = {
        "folder": f"{awkward_dir}/feed_records.parquet",
        "format": "parquet",
    }
    run(
        command,
        "--once",
        output=tmp_path,
        checkpoint=tmp_path / "checkpoint",
        **feed_options,
    )
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(str(tmp_path / table))
        .count()
        > 0
    )


def test_maintenance_commands_write_output_tables(spark, run, awkward_dir, tmp_path):
    history_path = f"{awkward_dir}/tx_history.parquet"
    records_path = f"{awkward_dir}/feed_records.parquet"
    run("compact", history=history_path, target=tmp_path / "compact")
    run("repair", history=history_path, target=tmp_path / "repair")
    run("quarantine", records=records_path, target=tmp_path / "quarantine")
    run("merge", history=history_path, records=records_path, target=tmp_path)
    run("archive", history=history_path, archive=tmp_path / "archive", days=5)
    for table in (
        "compact",
        "repair",
        "quarantine",
        "merged_history",
        "archive/*/live",
        "archive/*/archived",
    ):
        assert spark.read.parquet(str(tmp_path / table)).count() > 0


def test_packages_and_conf_options_are_passed_to_session(awkward_dir):
    with patch("txlens.cli.build_session") as mock_build_session:
        main(
            [
                "--packages=a:b:1",
                "--conf",
                "x=y=z",
                "query",
                "transfer_legs",
                f"--data={awkward_dir}",
            ]
        )
    assert mock_build_session.call_args.args[2] == {
        "spark.jars.packages": "a:b:1",
        "x": "y=z",
    }


def test_query_saves_result_as_parquet(spark, run, awkward_dir, tmp_path):
    run("query", "recent_users", data=awkward_dir, save=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_query_catalogue().values())

from pathlib import Path

import pytest

from orderlake import current_rows, open_topic
from orderlake.cli import discover_plans, main
from orderlake.sources.dataset import read_table
from orderlake.sources.feeds import unpack_export


def test_lake_pipeline_end_to_end(spark, lake, small_dir, awkward_dir, capsys):
    unpack_export(read_table(spark, small_dir, "csv_lines"), lake)
    main(
        [
            "land",
            "--lake",
            lake.root,
            "--changes",
            f"{awkward_dir}/order_changes.parquet",
        ]
    )
    for command in (
        "load",
        "build",
        "feeds-to-gold",
        "apply-changes",
        "refresh-revenue",
    ):
        main([command, "--lake", lake.root])
    assert "distinct_count" in capsys.readouterr().out
    order_count = lake.silver("orders").read().count()
    assert lake.gold("order_totals").read().count() == order_count > 0
    grand_total = lake.gold("city_revenue").read().filter("grain = 'all'").first()
    assert grand_total.order_count == order_count
    for incremental_table in (
        lake.silver("current_orders"),
        lake.gold("status_revenue"),
    ):
        assert incremental_table.version_count() == len(lake.landed_days()) + 1


def test_table_commands(spark, table, checkpoint, capsys):
    table.overwrite(spark.range(41, 42))
    table.overwrite(spark.range(77, 78))
    main(["restore", "--table", table.path, "--to-version", "0"])
    for command, expected in [
        (["show", "--version", "1"], "77|"),
        (["compact", "--sort-by", "id"], ""),
        (["show-changes", "--since-version", "1"], "removed"),
        (["history"], "restore"),
        (["follow", "--checkpoint", checkpoint, "--seconds", "0"], "41|"),
    ]:
        main([*command, "--table", table.path])
        assert expected in capsys.readouterr().out


def test_orders_are_produced_relayed_and_consumed(spark, table, lake, tmp_path):
    log_dir = str(tmp_path / "log")

    def run_command(command, *options):
        main(
            [
                command,
                *options,
                "--address",
                log_dir,
                "--checkpoint",
                str(tmp_path / command),
            ]
        )

    run_command(
        "produce",
        "--rate",
        "30",
        "--seconds",
        "2",
        "--reports",
        str(tmp_path / "reports"),
    )
    run_command("relay", "--to-address", log_dir, "--seconds", "0")
    run_command(
        "consume",
        "order-states",
        "--topic=processed_orders",
        "--table",
        table.path,
        "--seconds=0",
    )
    assert (
        current_rows(table).count() == open_topic(spark, log_dir).read().count() >= 30
    )

    metrics_table = lake.gold("lag")
    run_command(
        "monitor",
        "--table",
        lake.bronze("orders").path,
        "--metrics",
        metrics_table.path,
        "--seconds=0",
    )
    assert (
        metrics_table.read().groupBy().sum("messages").first()[0]
        == current_rows(table).count()
    )
    main(["close-hours", "--address", log_dir, "--lake", lake.root, "--seconds", "0"])
    assert not lake.silver("open_orders").read().isEmpty()


def test_run_plan_writes_output_without_overwriting(spark, small_dir, tmp_path):
    command = [
        "run-plan",
        "preview_rows",
        "--data",
        small_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_every_plan_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, plan in discover_plans().items():
        assert plan.__doc__, name
        assert f"`{name}`" in readme

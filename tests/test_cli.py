"""Test the command-line interface."""

from __future__ import annotations

import pytest

from promolift.cli import main
from promolift.plans.registry import get_jobs
from promolift.sources.outputs import Outputs
from tests.frames import collect_records


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_jobs())


def test_run_applies_campaign_options_and_writes_result(
    spark, data_root, tmp_path, capsys
):
    data_dir = str(data_root / "sf0.001")
    main(
        [
            "run",
            "campaign_viability",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--coupon-value",
            "2.5",
        ]
    )
    output_rows = collect_records(
        Outputs(spark, tmp_path).table("campaign_viability_result").read()
    )
    assert [row["cost"] / row["coupons"] for row in output_rows] == [2.5, 2.5]
    assert "control_avg_ticket" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["order_items", "--budget", "5"],
        ["order_items", "--end", "2001-01-01"],
    ],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "unused"])

"""Test the command-line interface."""

import pytest

from tickfolio import cli


def test_list_prints_every_job_with_one_line_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_accepts_job_options_and_saves_output(spark, sample, tmp_path):
    cli.main(
        [
            "run",
            "head_per_symbol",
            sample.folder,
            "limit=1",
            "--save",
            f"{tmp_path}/out",
            "--format",
            "csv",
        ]
    )
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    output_df = spark.read.csv(f"{tmp_path}/out", header=True)
    assert [(output_df.count(),)] == sample.rows(
        "SELECT count(DISTINCT symbol) FROM ticks"
    )


def test_unknown_option_exits_and_lists_valid_options(sample, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "rolling_metrics", sample.folder, "length=5"])
    assert "takes these options: window" in capsys.readouterr().err

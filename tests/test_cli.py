import pytest

from shelfprice import cli


def test_runs_job_with_options_and_saves_result(spark, tiny_dir, tmp_path):
    output = str(tmp_path / "bins")
    cli.main(
        [
            "--save-result",
            output,
            "price_quantile_bins",
            "--data-dir",
            tiny_dir,
            "--bins=4",
        ]
    )
    assert {row.price_bin for row in spark.read.parquet(output).collect()} == {
        0,
        1,
        2,
        3,
    }


def test_every_job_prints_help(capsys):
    for args in ([], *([name] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "--model-dir" in capsys.readouterr().out

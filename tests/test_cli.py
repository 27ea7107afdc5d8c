import pytest

from roadrate.cli import commands, main, parse_settings
from tests.support import data_dir, rows


def parse_command_settings(command: str, *assignments: str) -> dict:
    return parse_settings(commands()[command], assignments)


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_query"],
        ["quote_breakdown", "--set", "rates.colour=red"],
        ["quote_breakdown", "--set", "rates.score_weight=2"],
        ["quote_breakdown", "--conf", "spark.driver.memory"],
        ["score_drivers", "--output", "scores"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--data", "nowhere"])


def test_query_result_is_printed_or_exported_to_csv(spark, tmp_path, capsys):
    main(["risk_band_distribution", "--data", data_dir("sf0.001")])
    assert "Tier 1 - Preferred Plus" in capsys.readouterr().out
    main(
        [
            "extra_driver_features",
            "--data",
            data_dir("sf0.001"),
            "--csv",
            f"{tmp_path}/export",
        ]
    )
    assert (
        spark.read.csv(f"{tmp_path}/export", header=True)
        .first()["hour_shares"]
        .count(",")
        == 23
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["clean_points", "--data", str(tmp_path)])
    assert "trips is missing" in capsys.readouterr().err

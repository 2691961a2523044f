"""Test raw file ingestion, prepared files and the CLI commands that produce them. Malformed lines are synthetic."""

import csv
from datetime import date

import pytest

from tests.helpers import assert_rows_equal
from tricurve import cli
from tricurve.sources.raw_files import (
    PRICE_LAYOUT,
    RecordLayout,
    load_with_quarantine,
    read_view_csv,
    read_price_csv,
    write_line_files,
)

_ = None


def read_lines(folder, pattern="part-*"):
    return [
        line
        for path in sorted(folder.glob(pattern))
        for line in path.read_text("utf-8").splitlines()
    ]


def test_read_view_csv_keeps_malformed_records_and_skips_headers(spark, tmp_path):
    lines = [
        "k,2020010123,5",
        "article,timestamp,views",
        "k,bad,6",
        "",
        "k,2020010200,x",
        "k,2020010300",
    ]
    (tmp_path / "a b+c.csv").write_text(
        "\r\n".join([*lines, '"a,""b""\\",2020010500,3000000000', "k,2020010124,7,x"])
    )
    expected = [
        ("k", date(2020, 1, 1), 5),
        ("k", _, 6),
        ("k", date(2020, 1, 2), _),
        ("k", date(2020, 1, 3), _),
        ('a,"b"\\', date(2020, 1, 5), _),
        ("k", _, 7),
    ]
    assert_rows_equal(
        read_view_csv(spark, str(tmp_path)),
        [("a b+c.csv", *record) for record in expected],
    )


def test_supports_custom_record_layout(spark, tmp_path):
    (tmp_path / "gauges.txt").write_text("weir,31.01.2020,1.5\nweir,31x01x2020,2")
    records = read_price_csv(
        spark,
        str(tmp_path),
        RecordLayout("gauge string, day date, metres double", "dd.MM.yyyy"),
    )
    assert_rows_equal(
        records.drop("file_name"), [("weir", date(2020, 1, 31), 1.5), ("weir", _, 2.0)]
    )


def test_archived_lines_are_restored_in_order(spark, tmp_path):
    rows = [(9, "a", "last"), (2, "b", "other"), (1, "a", "first")]
    lines = spark.createDataFrame(rows, ["line_id", "file_name", "raw_line"])
    write_line_files(lines, str(tmp_path / "raw"))
    assert read_lines(tmp_path / "raw" / "file_name=a") == ["first", "last"]


def test_every_line_is_loaded_skipped_or_quarantined(spark, tmp_path):
    expected_reasons = {
        '"a,b",01/02/2020,1.5,': _,
        'a"b,01/02/2020,1e1,2': _,
        "": _,
        '"a,01/02/2020,1,1': "field_count",
        'a,01/02/2020,1,"1': "field_count",
        'a,01/02/2020,1,"1""': "field_count",
        "a,01/02/2020,1,1,": "field_count",
        " ": "field_count",
        '"",bad,bad,bad': "name",
        "a, 01/02/2020,1,1": "date",
        "a,01/02/2020,1e999,1": "value",
        "a,01/02/2020,1 ,1": "value",
        "a,01/02/2020,1, ": "volume",
    }
    lines = spark.createDataFrame(
        [(line,) for line in expected_reasons], "raw_line string"
    )
    valid_df, quarantined_df = load_with_quarantine(
        lines, PRICE_LAYOUT, str(tmp_path / "checked")
    )
    assert_rows_equal(
        valid_df,
        [("a,b", date(2020, 1, 2), 1.5, _), ('a"b', date(2020, 1, 2), 10.0, 2.0)],
    )
    assert_rows_equal(
        quarantined_df,
        [(line, reason) for line, reason in expected_reasons.items() if reason],
    )


@pytest.fixture
def raw(tmp_path):
    """Write raw files for constant-price stocks and two articles viewed on one day each, and return their paths."""
    (tmp_path / "prices.txt").write_text(
        "north_acme,12/30/2020,41.125,900\nsouth_acme,12/30/2020,7,1\n"
    )
    (tmp_path / "views.csv").write_text(
        "article,timestamp,views\nTulip,2020123000,57\nRose,2020122900,57\n"
    )
    return str(tmp_path / "prices.txt"), str(tmp_path / "views.csv")


MATCH = ("north_acme", "Rose", "Tulip", (2 / 1000) ** 0.5)


def test_cli_produces_matches_from_raw_files(spark, raw, tmp_path):
    stocks_path, articles_path, matches_path = (
        str(tmp_path / name) for name in ("stocks", "articles", "matches")
    )
    cli.main(["prepare-prices", raw[0], stocks_path, "--market", "south"])
    cli.main(
        [
            "prepare-prices",
            raw[0],
            stocks_path,
            "--market",
            "acme",
            "--max-series",
            "1",
            "--overwrite",
        ]
    )
    cli.main(["prepare-views", raw[1], articles_path, "--end", "2020-12-31"])
    cli.main(
        [
            "search",
            stocks_path,
            articles_path,
            matches_path,
            "--combiner",
            "max",
            "--threshold",
            "0.01",
        ]
    )
    assert_rows_equal(spark.read.parquet(matches_path), [MATCH])


def test_cli_runs_job_by_name(spark, data_root, tmp_path):
    cli.main(
        [
            "job",
            "quality.calendar_coverage",
            f"{data_root}/sf0.001",
            str(tmp_path / "coverage"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "coverage")).count() == 1012


def test_study_command_accepts_multiple_combiners_and_max_series(spark, raw, tmp_path):
    options = [
        "--market",
        "acme",
        "--max-series",
        "2",
        "--thresholds",
        "avg=0.5",
        "max=0.01",
    ]
    cli.main(["study", *raw, str(tmp_path / "study"), *options])
    matches_df = spark.read.parquet(f"{tmp_path}/study/matches/*")
    assert_rows_equal(matches_df, [("max", *MATCH), ("max", "south_acme", *MATCH[1:])])

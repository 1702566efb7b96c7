"""Tests for the report jobs and the CLI, on synthetic rating files."""

import json

import pytest

from tastekin import cli
from tastekin.jobs import FILE_JOBS, TABLE_JOBS
from tastekin.plans import file_reports
from tastekin.sources.store import Store
from tests.support import assert_same_rows
from tests.test_worked_example import TEST, TRAIN, approx_six_decimals


@pytest.fixture
def files(tmp_path):
    train_lines = [
        f"{user}::{movie}::{r}"
        for user, ratings in TRAIN.items()
        for movie, r in ratings.items()
    ]
    contents = {
        "train": ["user::movie::rating", "", *train_lines, "3::x::4"],
        "test": [f"{user}::{movie}::{r}::0" for (user, movie), r in TEST.items()]
        + ["1::1::9"],
        "sheet": [
            "id,title,rating",
            "10,Ten,5",
            "30,Thirty,1",
            '60,"Sixty, Thé",',
            "20,Twenty,0",
        ],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8")
    return {name: str(tmp_path / name) for name in (*contents, "report")}


def read_report(files):
    with open(files["report"], encoding="utf-8") as report_file:
        return json.load(report_file)


def run(job, spark, files, **options):
    job(spark, files["train"], files["test"], "::", files["report"], **options)
    return read_report(files)


def test_baseline_report_includes_timings_and_is_overwritten_on_rerun(spark, files):
    first_report = run(file_reports.baseline, spark, files, measurements=2)
    assert list(first_report) == ["Meta", "B.1", "B.2", "B.3"]
    paths = {"1.Train": files["train"], "2.Test": files["test"]}
    assert first_report["Meta"] == paths | {"3.Measurements": 2}
    assert list(first_report["B.1"].values()) == [3.1875, 3, 3.1875, 0, 3]
    assert list(first_report["B.2"].values()) == approx_six_decimals(
        [0.9375, 0.970833, 0.8, 0.870469]
    )
    assert list(first_report["B.3"]) == [
        "1.GlobalAvg",
        "2.UserAvg",
        "3.ItemAvg",
        "4.Baseline",
    ]
    assert all(
        t["average (ms)"] > t["stddev (ms)"] >= 0 for t in first_report["B.3"].values()
    )

    second_report = run(file_reports.distributed_baseline, spark, files)
    assert list(second_report) == ["Meta", "D.1"]
    assert second_report["Meta"]["3.Master"] == spark.sparkContext.master
    assert second_report["D.1"] == approx_six_decimals(
        first_report["B.1"] | {"6.Mae": 0.870469}
    )
    quarantine_df = (
        Store(spark, files["report"] + ".rejected").read("quarantine").drop("line_id")
    )
    expected = [("train", "bad_movie", "3::x::4"), ("test", "out_of_range", "1::1::9")]
    assert_same_rows(quarantine_df, expected)


def test_personalized_report(spark, files):
    report = run(file_reports.personalized, spark, files)
    assert report["P.1"] == approx_six_decimals(
        {"1.PredUser1Item1": 3, "2.OnesMAE": 0.870469}
    )
    assert list(report["P.2"].values()) == approx_six_decimals([0.5, 3, 0.925823])
    assert list(report["P.3"].values()) == approx_six_decimals([0.5, 3, 1.004167])


def test_knn_report_lists_k_values_in_order(spark, files):
    report = run(file_reports.knn, spark, files)
    spot_checks = {
        "1.k10u1v1": 1,
        "2.k10u1v864": 0,
        "3.k10u1v886": 0,
        "4.PredUser1Item1": 3,
    }
    assert report["N.1"] == spot_checks
    assert [k for k, _ in report["N.2"]["1.kNN-Mae"]] == [
        10,
        30,
        50,
        100,
        200,
        300,
        400,
        800,
        943,
    ]


def test_recommender_report(spark, files):
    file_reports.recommender(
        spark, files["train"], files["sheet"], "::", files["report"], 16
    )
    report = read_report(files)
    assert report["Meta"] == {"data": files["train"], "personal": files["sheet"]}
    assert report["R.1"] == {"PredUser1Item1": 3}
    assert report["R.2"] == [[60, "Sixty, Thé", 5], [40, None, 3], [50, None, 3]]


def test_recommender_fails_before_writing_on_rating_count_mismatch(
    spark, files, tmp_path
):
    with pytest.raises(ValueError, match="Expected 17 ratings but found 16"):
        file_reports.recommender(
            spark, files["train"], files["sheet"], "::", files["report"], 17
        )
    assert not list(tmp_path.glob("report*"))


def test_cli_runs_report_job(spark, files, capsys):
    path_args = [f"--{name}={files[name]}" for name in ("train", "test", "report")]
    cli.main(
        ["distributed_baseline", *path_args, "--separator=::", "--master=local[*]"]
    )
    assert read_report(files)["D.1"]["1.GlobalAvg"] == 3.1875
    assert "6.Mae" in capsys.readouterr().out


def test_cli_parses_boolean_flag():
    parser = cli.build_parser(FILE_JOBS, "")
    knn_args = ["knn", "--train", "a", "--test", "b"]
    assert parser.parse_args([*knn_args, "--numbered"]).numbered
    assert not parser.parse_args(knn_args).numbered


def test_cli_prints_help_for_every_job(capsys):
    parser = cli.build_parser(FILE_JOBS | TABLE_JOBS, "All jobs.")
    for name in FILE_JOBS | TABLE_JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--master" in capsys.readouterr().out

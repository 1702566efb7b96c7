"""Report jobs that read raw rating files and write a nested JSON document.

Paths may be a file, a directory or a glob pattern. Headers and blank lines are skipped. Malformed
lines are written to the ``quarantine`` table of a store at ``<report>.rejected``. Each job also
returns its metrics as a DataFrame. If ``measurements`` is greater than 0, the document includes a
section with fitting and scoring times over that many runs.

If ``numbered`` is set, each line starts with a sequence number and a tab. The sequence number
determines which rating is the latest, regardless of how the lines are split across files.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.evaluation import figures
from tastekin.evaluation.timing import time_predictors
from tastekin.scaling.skew import union_all
from tastekin.session import job
from tastekin.sources import delimited, sheet
from tastekin.sources.delimited import TAB
from tastekin.sources.files import SharedPath
from tastekin.sources.scratch import materialize
from tastekin.sources.store import Store

# Timing section layout for each report, as {section: {predictor: label}}.
BASELINE_TIMES = {
    "B.3": {
        "global": "1.GlobalAvg",
        "user": "2.UserAvg",
        "movie": "3.ItemAvg",
        "baseline": "4.Baseline",
    }
}
CLUSTER_TIMES = {"D.2": {"baseline": "1.DistributedBaseline"}}
PERSONALIZED_TIMES = {
    "P.4": {"uniform": "1.Ones", "cosine": "2.AdjustedCosine", "jaccard": "3.Jaccard"}
}
KNN_TIMES = {"N.3": {"knn": "1.kNN"}}


@job
def baseline(
    spark: SparkSession,
    train: str,
    test: str,
    separator: str = TAB,
    report: str | None = None,
    measurements: int = 0,
    numbered: bool = False,
) -> DataFrame:
    """Report average ratings and the errors of the three mean predictors and the baseline."""
    ratings = _load_ratings(
        spark, {"train": train, "test": test}, separator, report, numbered
    )
    meta = {"1.Train": train, "2.Test": test, "3.Measurements": measurements}
    timings = _measure_timings(*ratings, BASELINE_TIMES, measurements)
    return _build_report(
        figures.compute_baseline_metrics(*ratings), report, meta, timings
    )


@job
def distributed_baseline(
    spark: SparkSession,
    train: str,
    test: str,
    separator: str = TAB,
    report: str | None = None,
    measurements: int = 0,
    numbered: bool = False,
) -> DataFrame:
    """Report the baseline's statistics and error, along with the Spark master URL."""
    ratings = _load_ratings(
        spark, {"train": train, "test": test}, separator, report, numbered
    )
    master = spark.sparkContext.master
    meta = {
        "1.Train": train,
        "2.Test": test,
        "3.Master": master,
        "4.Measurements": measurements,
    }
    timings = _measure_timings(*ratings, CLUSTER_TIMES, measurements)
    return _build_report(
        figures.compute_cluster_metrics(*ratings), report, meta, timings
    )


@job
def personalized(
    spark: SparkSession,
    train: str,
    test: str,
    separator: str = TAB,
    report: str | None = None,
    measurements: int = 0,
    numbered: bool = False,
) -> DataFrame:
    """Report how uniform, adjusted-cosine and Jaccard weights compare."""
    ratings = _load_ratings(
        spark, {"train": train, "test": test}, separator, report, numbered
    )
    meta = {"1.Train": train, "2.Test": test, "3.Measurements": measurements}
    timings = _measure_timings(*ratings, PERSONALIZED_TIMES, measurements)
    return _build_report(
        figures.compute_personalized_metrics(*ratings), report, meta, timings
    )


@job
def knn(
    spark: SparkSession,
    train: str,
    test: str,
    separator: str = TAB,
    report: str | None = None,
    measurements: int = 0,
    numbered: bool = False,
) -> DataFrame:
    """Report nearest-neighbour similarities and the error at nine neighbourhood sizes."""
    ratings = _load_ratings(
        spark, {"train": train, "test": test}, separator, report, numbered
    )
    meta = {"1.Train": train, "2.Test": test, "3.Measurements": measurements}
    timings = _measure_timings(*ratings, KNN_TIMES, measurements)
    return _build_report(figures.compute_knn_metrics(*ratings), report, meta, timings)


@job
def recommender(
    spark: SparkSession,
    data: str,
    personal: str,
    separator: str = TAB,
    report: str | None = None,
    expected_ratings: int | None = None,
    user_id: int = sheet.SHEET_USER_ID,
    numbered: bool = False,
) -> DataFrame:
    """Append a personal CSV sheet to the ratings and report that user's top three unrated movies.

    Raises ``ValueError`` before writing anything if the count differs from ``expected_ratings``.
    """
    (ratings,) = _load_ratings(
        spark, {"data": data}, separator, report, numbered, expected_ratings
    )
    sheet_lines = _read_lines(spark, personal, numbered)
    all_ratings = sheet.union_personal_ratings(
        ratings, sheet.parse_sheet_ratings(sheet_lines, user_id)
    )
    metrics = figures.compute_recommender_metrics(
        all_ratings, sheet.parse_sheet_titles(sheet_lines), user_id
    )
    metrics = materialize(metrics, "report").orderBy("section", "rank")
    if report:
        spot_check, *recommendations = metrics.collect()
        document = {
            "Meta": {"data": data, "personal": personal},
            "R.1": {figures.DEFAULT_SPOT_CHECK.prediction_name: spot_check.prediction},
            "R.2": [
                [row.movie_id, row.title, row.prediction] for row in recommendations
            ],
        }
        _write_json(spark, report, document)
    return metrics


def _read_lines(spark: SparkSession, path: str, numbered: bool) -> DataFrame:
    return (delimited.read_numbered_lines if numbered else delimited.read_lines)(
        spark, path
    )


def _load_ratings(
    spark: SparkSession,
    paths: Mapping[str, str],
    separator: str,
    report: str | None,
    numbered: bool,
    expected_ratings: int | None = None,
) -> list[DataFrame]:
    """Return one ratings DataFrame per named path and quarantine all malformed lines."""
    lines = union_all(
        _read_lines(spark, path, numbered).withColumn("dataset", F.lit(name))
        for name, path in paths.items()
    )
    parsed = delimited.keep_parsed(delimited.parse_lines(lines, separator))
    ratings = delimited.accepted(parsed)
    if (
        expected_ratings is not None
        and (actual_count := ratings.count()) != expected_ratings
    ):
        raise ValueError(
            f"Expected {expected_ratings} ratings but found {actual_count}."
        )
    quarantine_store = Store(spark, report and f"{report}.rejected")
    quarantine_store.replace("quarantine", delimited.rejected(parsed, origin="dataset"))
    quarantine_store.commit()
    return [ratings.filter(F.col("dataset") == name) for name in paths]


def _measure_timings(
    train: DataFrame, test: DataFrame, layout: dict[str, dict[str, str]], num_runs: int
) -> dict:
    if num_runs <= 0:
        return {}
    ((section, labels),) = layout.items()
    timing_rows = time_predictors(
        train, test, list(labels), num_runs, "line_id"
    ).collect()
    stats_by_label = {
        labels[row.predictor]: {"average (ms)": row.mean_ms, "stddev (ms)": row.std_ms}
        for row in timing_rows
    }
    return {section: dict(sorted(stats_by_label.items()))}


def _build_report(
    metrics: DataFrame, report: str | None, meta: dict, timings: dict
) -> DataFrame:
    """Materialize the metrics and, if ``report`` is set, write them as JSON nested by section.

    Only about a dozen rows are collected. The k sweep is written as a list of ``[k, value]`` pairs.
    """
    metrics = materialize(metrics, "report").orderBy(metrics.columns)
    if report:
        sections: dict = {}
        for row in metrics.collect():
            section = sections.setdefault(row.section, {})
            if row.section == figures.K_SWEEP_SECTION:
                section.setdefault(row.metric, []).append([row.k, row.value])
            else:
                section[row.metric] = row.value
        _write_json(metrics.sparkSession, report, {"Meta": meta} | sections | timings)
    return metrics


def _write_json(spark: SparkSession, path: str, document: dict) -> None:
    SharedPath(spark, path).write_text(
        json.dumps(document, indent=4, ensure_ascii=False) + "\n"
    )

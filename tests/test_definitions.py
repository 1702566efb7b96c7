"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tastekin.jobs import TABLE_JOBS, get_reference_sql
from tests.samples import generate_edge_case_tables
from tests.support import add_rows, assert_same_rows, run_sql

JOBS_WITH_DEFINITIONS = [
    name for name, job in TABLE_JOBS.items() if get_reference_sql(job)
]
INPUTS = ["sample", "awkward", "untrained"]


@pytest.fixture(scope="module")
def outcomes(request, spark, tight_spark, data_dir, tmp_path_factory):
    """Run the selected test cases concurrently and yield their futures, keyed by test name.

    On inputs this small, a job spends most of its time waiting.
    """
    tables = generate_edge_case_tables()
    test_lines = [line for line in tables["rating_lines"] if line[2] == "test"]
    untrained_tables = tables | {"rating_lines": test_lines}
    untrained_tables |= dict.fromkeys(
        ("train_ratings", "dense_train_ratings", "personal_lines"), []
    )
    inputs = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "awkward": (
            tight_spark,
            add_rows(tmp_path_factory.mktemp("awkward"), **tables),
        ),
        "untrained": (
            spark,
            add_rows(tmp_path_factory.mktemp("untrained"), **untrained_tables),
        ),
    }

    def run_case(name, tables):
        session, input_dir = inputs[tables]
        result_df = TABLE_JOBS[name](session, input_dir)
        return (result_df.columns, result_df.collect()), run_sql(
            get_reference_sql(TABLE_JOBS[name]), input_dir
        )

    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {case.name: pool.submit(run_case, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", INPUTS)
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_reference_sql(request, outcomes, name, tables):
    (columns, rows), (expected_columns, expected_rows) = outcomes[
        request.node.name
    ].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or tables == "untrained"

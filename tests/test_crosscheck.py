"""Check that every job expressible in SQL returns exactly the rows of its reference query."""

from contextlib import contextmanager, nullcontext

import pytest

from gutlake.crosscheck import PACKAGE_DIR, load_statement
from gutlake.jobs import JOBS
from gutlake.operators import filters, joins, ranking
from gutlake.plans import otu_matrix
from gutlake.session import run_concurrently
from tests.helpers import (
    assert_same_rows,
    executed_plan,
    dataset_path,
    run_sql,
    settings,
    write_tables,
)
from tests.odd_tables import make_edge_case_tables

SQL_QUERY_NAMES = sorted(path.stem for path in PACKAGE_DIR.glob("*/sql/[a-z]*.sql"))


@pytest.fixture(scope="module", params=["given", "odd", "empty", "as if huge"])
def case(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def folder(case, odd, tmp_path_factory) -> str:
    if case in ("given", "odd"):
        return odd if case == "odd" else dataset_path("sf0.001")
    rows = {} if case == "empty" else make_edge_case_tables(seed=2)
    return write_tables(tmp_path_factory.mktemp("warehouse"), **rows)


@contextmanager
def as_if_huge(spark):
    """Lower size thresholds to force the large-input code paths: salting, chunking and shuffles."""
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, settings(spark, no_broadcast):
        patch.setattr(filters, "LISTED_KEYS", 1)
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "HOT_KEY_ROWS", 2)
        patch.setattr(ranking, "ROWS_PER_WINDOW", 1)
        patch.setattr(otu_matrix, "PIVOTED_SAMPLES", 1)
        yield


@pytest.fixture(scope="module")
def outcomes(spark, case, folder) -> dict:
    """Run all jobs concurrently and return each job's rows and executed plan, or its exception."""

    def run_job(job):
        try:
            result = job(spark, folder)
            return result.toArrow(), executed_plan(result)
        except Exception as error:
            return error

    with as_if_huge(spark) if case == "as if huge" else nullcontext():
        return dict(zip(JOBS, run_concurrently(spark, run_job, JOBS.values())))


def get_outcome(outcomes: dict, name: str) -> tuple:
    if isinstance(outcomes[name], Exception):
        raise outcomes[name]
    return outcomes[name]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_job_matches_reference_sql(outcomes, folder, name):
    rows, _ = get_outcome(outcomes, name)
    assert_same_rows(rows, run_sql(folder, load_statement(name)))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_plan_has_no_cross_join_or_row_wise_python_udf(outcomes, name):
    _, plan = get_outcome(outcomes, name)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan

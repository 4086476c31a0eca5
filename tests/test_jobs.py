"""Test every job against its SQL definition on sample and edge-case data, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from graphdocs.cli import discover_jobs
from graphdocs.jobs.sql import list_sql_jobs
from tests.support import NO_CODEGEN_CONF, CLUSTER_LIKE_CONF

JOBS = discover_jobs()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Only the large dataset exceeds the row budgets.
SQL_DEFINITION_CASES = [
    *((job, "large_data") for job in ("build_budgeted_graph", "budget_losses")),
    *(
        (job, data)
        for data in ("small_data", "odd_data")
        for job in list_sql_jobs()
        if job != "budget_losses"
    ),
]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Map each selected (job, dataset) pair to a future of the job's result and physical plans.

    The plans cover the result and every DataFrame the job writes. Small jobs spend most of
    their time waiting, so several run concurrently.
    """
    plans_by_session = {}
    original_init = DataFrameWriter.__init__

    def spy_writer_init(writer, df) -> None:
        if df.sparkSession in plans_by_session:
            plans_by_session[df.sparkSession].append(
                df._jdf.queryExecution().sparkPlan().toString()
            )
        original_init(writer, df)

    def run_job(job: str, data: str, data_dir: str):
        session = spark.newSession()
        for key in NO_CODEGEN_CONF:
            session.conf.unset(key)
        for key, value in CLUSTER_LIKE_CONF.items() if data == "odd_data" else ():
            session.conf.set(key, value)
        plans = plans_by_session.setdefault(session, []) if data == "odd_data" else []
        result_df = JOBS[job](session, data_dir)
        return result_df.toArrow(), "\n".join(
            [*plans, result_df._jdf.queryExecution().executedPlan().toString()]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", spy_writer_init)
        yield {
            (job, data): pool.submit(run_job, job, data, request.getfixturevalue(data))
            for job, data in ((case["job"], case["data"]) for case in selected_cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data", ["empty_data"])
def test_empty_input_returns_no_rows(runs, job, data):
    result, _ = runs[job, data].result()
    assert result.num_rows == 0

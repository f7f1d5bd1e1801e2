"""Compare each job with the reference SQL query of the same name, run in DuckDB on the same tables."""

import importlib
import importlib.util
from functools import partial

from larder.cli import find_jobs
from larder.plans.publishing import REPORTS
from tests.support import NO_BROADCAST, assert_matches_sql, executed_plan, settings

JOBS = find_jobs()
SORTED_JOBS = {
    "nearest_supplier",
    "recipe_recommendation",
    "daily_session_report",
    "top_urgent_parts",
    "customers_by_email",
    "customers_by_name",
    "orders_newest_first",
    "newest_orders",
}


def get_job_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def check(spark, data_dir: str, name: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, get_job_sql(name), ordered=name in SORTED_JOBS
    )
    plan = executed_plan(result_df)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


def test_jobs_match_sql_on_edge_case_tables(spark, awkward_dir, check_together):
    check_together(
        {
            name: partial(check, spark, awkward_dir, name)
            for name in JOBS
            if get_job_sql(name)
        }
    )


def test_main_reports_match_sql_on_sample_tables(spark, small_dir, check_together):
    check_together(
        {
            report.__name__: partial(check, spark, small_dir, report.__name__)
            for report in REPORTS
        }
    )


def test_jobs_requiring_filter_and_error_events_match_sql_on_sample_log(
    spark, small_dir, check_together
):
    job_names = ["search_filter_demand", "session_pattern_matches"]
    check_together({name: partial(check, spark, small_dir, name) for name in job_names})


def test_jobs_match_sql_with_broadcast_disabled(spark, awkward_dir, check_together):
    job_names = [
        "nearest_supplier",
        "recipe_recommendation",
        "duplicate_customer_groups",
        "best_matching_recipes",
    ]
    with settings(spark, NO_BROADCAST):
        check_together(
            {name: partial(check, spark, awkward_dir, name) for name in job_names}
        )

"""Check physical plans for the optimizations that keep the jobs fast on large tables."""

import json
import re
from datetime import datetime

from larder.plans import event_log, geocoding, orders, recipes, sessions, suppliers
from tests.support import assert_rows, final_plan, count_spark_jobs


def test_top_urgent_parts_pushes_down_filters_and_rank_limit_with_one_shuffle(
    spark, small_dir
):
    plan = final_plan(orders.top_urgent_parts(spark, small_dir))
    assert (
        "EqualTo(o_orderpriority,1-URGENT)" in plan
        and "EqualTo(c_mktsegment,AUTOMOBILE)" in plan
    )
    assert (
        re.search(r"WindowGroupLimit .* Partial", plan)
        and "TakeOrderedAndProject" in plan
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_reading_order_tables_triggers_no_schema_inference_job(spark, small_dir):
    assert (
        count_spark_jobs(spark, lambda: orders.top_urgent_parts(spark, small_dir)) == 0
    )


def test_spend_by_segment_reads_line_items_once(spark, small_dir):
    assert (
        final_plan(orders.segment_priority_spend(spark, small_dir)).count(
            "FileScan parquet [l_orderkey"
        )
        == 1
    )


def test_customers_in_cities_pushes_down_state_filter(spark, small_dir):
    assert "In(customer_state, [CA,KY,TX])" in final_plan(
        geocoding.customers_in_cities(spark, small_dir)
    )


def test_nearest_supplier_final_plan_has_no_distance_computation(spark, small_dir):
    assert "ASIN" not in final_plan(suppliers.nearest_supplier(spark, small_dir))


def test_event_log_is_scanned_and_parsed_once(spark, small_dir):
    for job in (
        sessions.daily_session_report,
        sessions.event_transitions,
        sessions.search_term_conversion,
    ):
        plan = final_plan(job(spark, small_dir))
        assert len(re.findall(r"FileScan parquet \[event_id", plan)) == 1
        assert len(re.findall(r"^.*parseJson", plan, re.MULTILINE)) == 1


def test_unused_payload_column_is_pruned(spark, small_dir):
    assert "event_details" not in final_plan(
        sessions.concurrent_sessions(spark, small_dir)
    )


def test_sampling_sessions_needs_no_shuffle(spark, small_dir):
    assert "Exchange" not in final_plan(event_log.session_sample(spark, small_dir))


def test_job_count_is_independent_of_search_term_length(spark, tables):
    def count_jobs(num_words: int) -> int:
        words = [f"w{i}" for i in range(num_words)]
        catalog = [words, words[::-1], words[1:], words[:-1], [*words, "more"]]
        term = " ".join(words)
        data_dir = tables(
            recipe=[(str(i), None, tags) for i, tags in enumerate(catalog)],
            website_activity=[
                (
                    1,
                    "s",
                    datetime(2024, 3, 4),
                    json.dumps({"event": "search", "search_term": term}),
                )
            ],
        )
        return count_spark_jobs(
            spark,
            lambda: assert_rows(
                recipes.search_catalog_coverage(spark, data_dir), [(term, 1, 3, 0)]
            ),
        )

    # Adaptive query execution may plan one job more or fewer, depending on which stage finishes first.
    assert abs(count_jobs(200) - count_jobs(3)) <= 2

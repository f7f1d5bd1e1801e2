"""Tests for approximate aggregates against exact results, and for random sampling invariants."""

from collections import Counter

import pytest

from larder.plans import campaign, event_log, profiling
from larder.plans.campaign_sql import RECIPE_RECOMMENDATION
from larder.plans.event_log_sql import PARSED_LOG
from larder.plans.extracts.rankings import log_preview
from larder.plans.sessions_sql import SESSION_METRICS
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, query, collect_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=2)


def test_daily_reach(spark, data_dir):
    exact = query(
        data_dir,
        f"""WITH log AS (SELECT *, event_timestamp::DATE AS logged_on FROM ({PARSED_LOG}))
            SELECT day, count(DISTINCT session_id) FILTER (logged_on = day), count(DISTINCT session_id),
                   count(DISTINCT recipe_id) FILTER (logged_on = day)
            FROM (SELECT DISTINCT logged_on AS day FROM log) JOIN log ON logged_on BETWEEN day - 6 AND day
            GROUP BY day ORDER BY day""",
    )
    for actual, expected in zip(
        sorted(collect_rows(profiling.approx_daily_reach(spark, data_dir))),
        exact,
        strict=True,
    ):
        assert actual[0] == expected[0] and actual[1:] == approx_counts(expected[1:])


def test_session_length_quantiles(spark, data_dir):
    lengths_by_day = query(
        data_dir,
        f"""SELECT min_event_timestamp::DATE AS day, list(length_seconds ORDER BY length_seconds)
            FROM ({SESSION_METRICS}) WHERE session_id IS NOT NULL AND day IS NOT NULL GROUP BY day ORDER BY day""",
    )
    actual = sorted(
        collect_rows(profiling.approx_session_length_quantiles(spark, data_dir))
    )
    for row, (day, lengths) in zip(actual, lengths_by_day, strict=True):
        n = len(lengths)
        assert row[:2] == (day, n)
        for q, value in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert value in [
                length
                for rank, length in enumerate(lengths, 1)
                if abs(rank - q * n) <= 1 + n / 200
            ]


def test_frequent_payloads(spark, data_dir):
    counts = Counter(
        row[0] for row in query(data_dir, "SELECT event_details FROM website_activity")
    )
    del counts[None]
    threshold = counts.total() / 1000
    estimates = dict(collect_rows(profiling.approx_frequent_payloads(spark, data_dir)))
    assert {payload for payload, count in counts.items() if count >= threshold} <= set(
        estimates
    )
    for payload, estimate in estimates.items():
        assert counts[payload] >= threshold / 2 >= abs(estimate - counts[payload])


def test_column_profile(spark, data_dir):
    profiles = collect_rows(profiling.approx_column_profile(spark, data_dir))
    assert len({row[:2] for row in profiles}) == len(profiles) == 22
    for table, column, *stats in profiles:
        (exact,) = query(
            data_dir,
            f"""SELECT count(*), count(*) - count(text), count(*) FILTER (text <> trim(text, ' ')),
                       count(DISTINCT text), count(DISTINCT upper(trim(text, ' ')))
                FROM (SELECT {column}::VARCHAR AS text FROM {table})""",
        )
        assert tuple(stats[:3]) == exact[:3] and tuple(stats[3:]) == approx_counts(
            exact[3:]
        )


def test_session_sample_keeps_whole_sessions(spark, medium_dir, tables):
    log = query(medium_dir, "SELECT * FROM website_activity")
    sample = collect_rows(event_log.session_sample(spark, medium_dir))
    sampled_ids = {row[1] for row in sample}
    session_ids = {row[1] for row in log} - {None}
    assert (
        None not in sampled_ids
        and abs(len(sampled_ids) - 0.05 * len(session_ids)) <= len(session_ids) ** 0.5
    )
    assert_rows(sample, [row for row in log if row[1] in sampled_ids])

    other_log = log[::-3] * 2
    resampled = event_log.session_sample(spark, tables(website_activity=other_log))
    assert_rows(resampled, [row for row in other_log if row[1] in sampled_ids])
    assert {
        row[1]
        for row in collect_rows(event_log.session_sample(spark, medium_dir, seed=1))
    } != sampled_ids


def test_control_group_is_exactly_ten_percent_of_each_stratum(spark, data_dir):
    actual = collect_rows(campaign.campaign_control_group(spark, data_dir))
    audience = query(
        data_dir, f"SELECT customer_id, preference1 FROM ({RECIPE_RECOMMENDATION})"
    )
    assert_rows([row[:2] for row in actual], audience)
    assert {row[2] for row in actual} == {"control", "send"}
    control_counts = Counter(row[1] for row in actual if row[2] == "control")
    assert all(
        control_counts[tag] == (size + 5) // 10
        for tag, size in Counter(row[1] for row in actual).items()
    )


def test_control_group_depends_on_seed_not_row_order(spark, awkward_dir, tables):
    assignments = collect_rows(campaign.campaign_control_group(spark, awkward_dir))
    reversed_dir = tables(
        **{name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    )
    assert_rows(campaign.campaign_control_group(spark, reversed_dir), assignments)
    assert set(
        collect_rows(campaign.campaign_control_group(spark, awkward_dir, seed=1))
    ) != set(assignments)


def test_log_preview(spark, awkward_dir):
    preview = Counter(collect_rows(log_preview(spark, awkward_dir)))
    assert preview.total() == 100 and preview <= Counter(
        query(awkward_dir, "SELECT * FROM website_activity")
    )

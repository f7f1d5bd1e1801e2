"""Test streaming search outcomes for correctness on out-of-order batches and for per-batch shuffle size."""

import random
from datetime import datetime, timedelta

from larder.operators.reshape import create_small_df
from larder.sources.scratch import materialize
from larder.sources.tables import SCHEMAS
from larder.streaming.events import StreamingSearchOutcomes
from larder.streaming.events_sql import SEARCH_OUTCOMES
from tests.support import assert_matches_sql, settings, measure_shuffle_write

PAYLOADS = [
    '{"event":"search"}',
    *[f'{{"event":"view_recipe","recipe_id":"{name}"}}' for name in "ab"],
]


def at(minutes: int) -> datetime:
    return datetime(2024, 3, 10) + timedelta(minutes=minutes)


def absorb(job: StreamingSearchOutcomes, rows: list[tuple], version: int) -> None:
    job.absorb(
        materialize(
            job.prepare(create_small_df(job.spark, SCHEMAS["website_activity"], rows))
        ),
        version,
    )


def test_outcomes_match_batch_sql_with_ties_duplicates_and_late_views(spark, tables):
    rng = random.Random(0)
    job = StreamingSearchOutcomes(spark)
    event_ids = [None, -(2**63), 1, 2**63 - 1]
    log_rows = [
        (
            rng.choice(event_ids),
            rng.choice("stu"),
            at(rng.randrange(90)),
            rng.choice(PAYLOADS),
        )
        for _ in range(300)
    ]
    log_rows = rng.choices(log_rows, k=600)
    for version in range(3):
        absorb(job, log_rows[version::3], version)
    assert_matches_sql(job.read(), tables(website_activity=log_rows), SEARCH_OUTCOMES)


def test_batch_shuffles_new_rows_once_and_skips_unaffected_sessions(spark):
    rng = random.Random(0)
    job = StreamingSearchOutcomes(spark)
    log_rows = [
        (event_id, rng.randbytes(250).hex(), at(1), rng.choice(PAYLOADS))
        for event_id in range(4000)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        absorb(job, log_rows[:3000], 0)
        assert (
            measure_shuffle_write(spark, lambda: absorb(job, log_rows[3000:], 1))
            < 3 * 1000 * 500
        )

"""Test weekly view and session counts per tag when the tags span multiple bitmap blocks."""

import json
import random
from datetime import datetime

from larder.plans.recipes import weekly_tag_views
from larder.plans.recipes_sql import WEEKLY_TAG_VIEWS
from tests.support import assert_matches_sql, measure_shuffle_write


def test_session_counts_are_exact_without_shuffling_a_row_per_session_tag(
    spark, tables
):
    rng = random.Random(0)
    recipes = [
        (f"r{i}", None, [f"tag {tag}" for tag in rng.sample(range(700), 60)])
        for i in range(30)
    ]
    views = [
        (rng.choice([None, *[f"s{rng.randrange(1500)}"] * 9]), f"r{rng.randrange(32)}")
        for _ in range(4000)
    ]
    events = [
        (
            event_id,
            session_id,
            datetime(2024, 3, 4 + event_id % 14),
            json.dumps({"event": "view_recipe", "recipe_id": recipe_id}),
        )
        for event_id, (session_id, recipe_id) in enumerate([*views, (None, "unnamed")])
    ]
    data_dir = tables(
        recipe=[*recipes, ("r30", None, None), ("unnamed", None, ["rare"])],
        website_activity=events + events[:99],
    )

    def check_result() -> None:
        assert_matches_sql(
            weekly_tag_views(spark, data_dir), data_dir, WEEKLY_TAG_VIEWS
        )

    assert measure_shuffle_write(spark, check_result, "Records") < 10 * len(events)

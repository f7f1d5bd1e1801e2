"""Test item suggestions for shuffle size and for consistent results across small and large groups."""

import random

from larder.models import suggestions
from larder.operators.reshape import create_small_df
from tests.support import collect_rows, measure_shuffle_write


def random_memberships(spark, num_groups: int, num_items: int, name_bytes: int):
    rng = random.Random(0)
    group_names = [rng.randbytes(name_bytes // 2).hex() for _ in range(num_groups)]
    pairs = [
        (name, f"item {item}")
        for name in group_names
        for item in rng.sample(range(num_items), rng.randint(1, 5))
    ]
    return create_small_df(spark, "group string, item string", pairs)


def test_group_names_are_not_shuffled_per_preference_or_candidate(spark):
    memberships_df = random_memberships(spark, 1000, 100, 1000)
    shuffle_bytes = measure_shuffle_write(
        spark, lambda: suggestions.suggest_items(memberships_df, 5, 64).collect()
    )
    assert shuffle_bytes < 10 * 1000 * 1000


def test_splitting_groups_does_not_change_suggestions(spark, monkeypatch):
    # Few groups share a preference, so many suggestion lists are padded with popular items.
    memberships_df = random_memberships(spark, 40, 150, 8)
    unsplit_rows = sorted(
        collect_rows(suggestions.suggest_items(memberships_df, 5, 24))
    )
    monkeypatch.setattr(suggestions, "_SHORT_LIST", 6)
    monkeypatch.setattr(suggestions, "_ITEMS_PER_PART", 1)
    assert (
        sorted(collect_rows(suggestions.suggest_items(memberships_df, 5, 24)))
        == unsplit_rows
    )
    assert (
        len(unsplit_rows) == 200
        and min(row[3] for row in unsplit_rows) <= suggestions.POPULARITY_WEIGHT
    )

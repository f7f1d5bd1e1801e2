"""Compare session pattern matching with a regex reference that encodes each event as one letter."""

import random
import re
from datetime import datetime, timedelta
from functools import partial

import pytest

from larder.operators.events import (
    EVENT_SCHEMA,
    distinct_events,
    filter_orderable_events,
)
from larder.operators.patterns import Step, find_matches, run_fragments
from larder.operators.reshape import create_small_df
from larder.operators.sequences import Bursts
from larder.plans.event_log import read_log
from larder.plans.sessions import session_pattern_matches
from tests.support import assert_rows, final_plan

START = datetime(2024, 3, 9, 23, 58)
PATTERNS = {
    "two steps": ([Step("first", "a"), Step("second", "b")], "c"),
    "overlapping itself": (
        [Step("out", "a"), Step("there", "b"), Step("back", "a")],
        "",
    ),
    "bounded repeats": ([Step("few", "a", 2, 3), Step("one", "b", 1, 1)], "a"),
    "optional steps": (
        [
            Step("lead", "c", 0),
            Step("main", "a"),
            Step("aside", "b", 0, 2),
            Step("end", "c", 0),
        ],
        "b",
    ),
    "one long run": ([Step("many", "a", 40)], ""),
}


def generate_sessions() -> dict[str, list[tuple[datetime, str]]]:
    """Generate short sessions, plus long ones with large gaps, alternating event types or identical timestamps."""
    rng = random.Random(0)

    def add_timestamps(letters: str, gaps: list[int]) -> list[tuple[datetime, str]]:
        timestamp = START
        return [
            (timestamp := timestamp + timedelta(seconds=rng.choice(gaps)), letter)
            for letter in letters
        ]

    def generate_runs(num_runs: int) -> str:
        return "".join(
            letter * rng.choice([1, 1, 1, 2, 3, 4])
            for letter in rng.choices("aabbc", k=num_runs)
        )

    sessions = {
        f"s{i}": add_timestamps(generate_runs(i % 12), [0, 5, 400]) for i in range(80)
    }
    sessions["slow"] = add_timestamps(
        generate_runs(200) + "a" * 300 + "b" * 200 + "bc" * 30 + generate_runs(200),
        [0, 30, 100, 90_000],
    )
    return sessions | {
        "alternating": add_timestamps("ab" * 200, [60]),
        "stuck": add_timestamps(generate_runs(700) + "a" * 900 + "b", [0]),
    }


def regex_matches(
    sessions: dict, steps: list[Step], not_followed_by: str
) -> list[tuple]:
    def build_step_regex(step: Step) -> str:
        letter = step.event_type
        run_regex = (
            f"(?<!{letter}){letter}{{{max(step.at_least, 1)},{step.at_most or ''}}}"
        )
        return f"((?:{run_regex}){'' if step.at_least else '?'})(?!{letter})"

    pattern = "".join(
        [
            *map(build_step_regex, steps),
            *[f"(?!{letter})" for letter in not_followed_by],
        ]
    )
    rows = []
    for session_id, events in sessions.items():
        letters = "".join(letter for _, letter in events)
        for match_number, match in enumerate(re.finditer(pattern, letters), 1):
            time_range = events[match.start()][0], events[match.end() - 1][0]
            rows.append(
                (
                    session_id,
                    match_number,
                    *time_range,
                    *map(len, match.groups()),
                    letters[match.end() :][:1] or None,
                )
            )
    return rows


def test_find_matches_agrees_with_regex_across_slices_bursts_and_blocks(
    spark, check_together
):
    sessions = generate_sessions()
    rows = [
        (n, session_id, timestamp, None, letter)
        for session_id, events in sessions.items()
        for n, (timestamp, letter) in enumerate(events)
    ]
    events_df = create_small_df(spark, EVENT_SCHEMA, rows)
    bursts = Bursts.of(events_df)
    assert (
        bursts.slice(events_df)
        .filter("session_id = 'stuck'")
        .select("_slice")
        .distinct()
        .count()
        > 10
    )

    def check_pattern(steps, not_followed_by):
        expected = regex_matches(sessions, steps, not_followed_by)
        assert expected
        assert_rows(
            find_matches(events_df, bursts, steps, list(not_followed_by), block_runs=7),
            expected,
        )

    check_together(
        {name: partial(check_pattern, *pattern) for name, pattern in PATTERNS.items()}
    )


def test_session_pattern_matches_on_failed_search_example(spark, tables):
    event_types = {
        "s": "search",
        "e": "client_error",
        "v": "view_recipe",
        "p": "pageview",
        "S": "Search",
    }

    def timestamp_at(step: int) -> datetime:
        return START + timedelta(hours=step)

    sessions = {"a": "espseesevsep", "b": "sSv", None: "se"}
    events = [
        (1, session_id, timestamp_at(n), f'{{"event":"{event_types[letter]}"}}')
        for session_id, letters in sessions.items()
        for n, letter in enumerate(letters)
    ]
    data_dir = tables(website_activity=events * 2)
    expected = [
        ("a", 1, timestamp_at(1), timestamp_at(5), 2, 2, True),
        ("a", 2, timestamp_at(9), timestamp_at(10), 1, 1, False),
    ]
    assert_rows(session_pattern_matches(spark, data_dir), expected)
    recovered_df = session_pattern_matches(
        spark,
        data_dir,
        [["errors", "client_error", 1, 9], ["views", "view_recipe"]],
        [],
    )
    assert_rows(recovered_df, [("a", 1, timestamp_at(0), timestamp_at(8), 4, 1, False)])
    assert session_pattern_matches(spark, tables()).isEmpty()


def test_run_fragments_scans_event_log_once(spark, small_dir):
    events_df = distinct_events(filter_orderable_events(read_log(spark, small_dir)))
    assert (
        final_plan(run_fragments(events_df, Bursts(None))).count("FileScan parquet")
        == 1
    )


@pytest.mark.parametrize(
    "steps", [[], [Step("a", "a", 0)], [Step("a", "a"), Step("again", "a")]]
)
def test_rejects_patterns_that_never_or_always_match(spark, steps):
    with pytest.raises(ValueError, match="step"):
        find_matches(create_small_df(spark, EVENT_SCHEMA), Bursts(None), steps)

"""Parse the raw event log and aggregate it into session and daily totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from larder.functions.clock import to_calendar_date, whole_seconds_between
from larder.functions.numbers import rounded_ratio
from larder.functions.payload import get_field_as_string, may_contain_any, parse_payload
from larder.functions.text import empty_to_null, strip_quotes
from larder.operators.ranking import first_per_group
from larder.operators.reshape import union_by_name

# Values of the payload's "event" field that the jobs recognize.
SEARCH = "search"
VIEW = "view_recipe"
SAVE = "save_recipe"
ERROR = "client_error"

EVENT_COLUMNS = ["event_id", "session_id", "event_timestamp", "recipe_id", "event_type"]
EVENT_SCHEMA = "event_id bigint, session_id string, event_timestamp timestamp_ntz, recipe_id string, event_type string"
DAY_SUMS = ["sessions", "named_sessions", "length_sum", "rated_sessions", "ratio_sum"]


def is_type(event_type: str) -> Column:
    """Return a predicate that matches the given event type exactly."""
    return col("event_type") == event_type


def filter_orderable_events(df: DataFrame) -> DataFrame:
    """Keep log rows or events that have the session ID and timestamp needed to order them within a session."""
    return df.filter(col("session_id").isNotNull() & col("event_timestamp").isNotNull())


def parse_log(log: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``event_details`` into ``payload`` and extract ``recipe_id`` and ``event_type``.

    Invalid JSON yields null in all three columns, or raises an error if ``strict`` is set.
    """
    # Catalyst inlines a projected expression into every downstream filter on it, but cannot inline generator
    # output. Single-row generators ensure that parsing and field extraction run only once per payload.
    parsed = log.withColumn(
        "payload", explode(array(parse_payload("event_details", strict)))
    )
    fields = struct(
        strip_quotes(
            get_field_as_string("payload", "event_details", "recipe_id")
        ).alias("recipe_id"),
        strip_quotes(get_field_as_string("payload", "event_details", "event")).alias(
            "event_type"
        ),
    )
    return parsed.select("*", inline(array(fields)))


def distinct_events(log: DataFrame, strict: bool = False) -> DataFrame:
    """Parse a batch or streaming log into events, deduplicated on all five event columns."""
    return parse_log(log, strict).select(*EVENT_COLUMNS).distinct()


def filter_by_event_type(log: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types, including duplicates. A prefilter avoids parsing most other rows."""
    parsed = parse_log(log.filter(may_contain_any("event_details", event_types)))
    return parsed.filter(col("event_type").isin(*event_types)).select(*EVENT_COLUMNS)


def recipe_views(log: DataFrame) -> DataFrame:
    """Return distinct recipe view events with a non-null ``recipe_id``."""
    return (
        filter_by_event_type(log, VIEW)
        .filter(col("recipe_id").isNotNull())
        .drop("event_type")
        .distinct()
    )


def viewed_recipes(log: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return distinct (``session_id``, ``recipe_id``) pairs for views of recipes present in ``recipes``."""
    views = filter_by_event_type(log.filter(col("session_id").isNotNull()), VIEW)
    pairs = views.select("session_id", "recipe_id").distinct()
    return pairs.join(recipes, "recipe_id", "left_semi").select(
        "session_id", "recipe_id"
    )


def events_with_terms(log: DataFrame) -> DataFrame:
    """Return distinct events with each search's trimmed, lowercase ``term``, using the minimum if duplicates differ."""
    term = empty_to_null(
        lower(trim(get_field_as_string("payload", "event_details", "search_term")))
    )
    with_terms = parse_log(log).select(
        *EVENT_COLUMNS, when(is_type(SEARCH), term).alias("term")
    )
    return with_terms.groupBy(*EVENT_COLUMNS).agg(F.min("term").alias("term"))


def _session_aggregates() -> list[Column]:
    return [
        F.min("event_timestamp").alias("min_event_timestamp"),
        F.max("event_timestamp").alias("max_event_timestamp"),
        count_if(is_type(SEARCH)).alias("searches"),
        count_if(is_type(VIEW)).alias("views"),
    ]


def _session_length() -> Column:
    return whole_seconds_between("min_event_timestamp", "max_event_timestamp")


def _searches_per_view() -> Column:
    return rounded_ratio(col("searches"), col("views"))


def session_totals(events: DataFrame) -> DataFrame:
    """Compute the first and last timestamps and the search and view counts for each session."""
    return events.groupBy("session_id").agg(*_session_aggregates())


def combine_session_totals(*partial_totals: DataFrame) -> DataFrame:
    """Merge partial session totals computed over disjoint sets of events."""
    return (
        union_by_name(partial_totals)
        .groupBy("session_id")
        .agg(
            F.min("min_event_timestamp").alias("min_event_timestamp"),
            F.max("max_event_timestamp").alias("max_event_timestamp"),
            F.sum("searches").alias("searches"),
            F.sum("views").alias("views"),
        )
    )


def measure_sessions(totals: DataFrame) -> DataFrame:
    """Compute each session's length and rounded searches per recipe view from its totals."""
    return totals.select(
        "session_id",
        "min_event_timestamp",
        "max_event_timestamp",
        _session_length().alias("length_seconds"),
        _searches_per_view().alias("searches_per_recipe_view"),
    )


def session_spans(log: DataFrame) -> DataFrame:
    """Return ``started_at`` and ``ended_at`` for each session without reading payloads."""
    return (
        filter_orderable_events(log)
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
        )
    )


def daily_recipe_counts(events: DataFrame) -> DataFrame:
    """Count events of any type per recipe and day."""
    recipe_events = events.filter(col("recipe_id").isNotNull()).withColumn(
        "event_day", to_calendar_date("event_timestamp")
    )
    return recipe_events.groupBy("event_day", "recipe_id").agg(
        count("*").alias("total_views")
    )


def daily_top_recipes(recipe_counts: DataFrame) -> DataFrame:
    """Return the recipe with the highest count for each day, breaking ties by smallest ID."""
    return first_per_group(
        recipe_counts, ["event_day"], [desc("total_views"), "recipe_id"]
    )


def session_contributions(weight: Column | int) -> dict[str, Column]:
    """Return a session totals row's contributions to the daily sums, scaled by ``weight``. Use -1 to retract them."""
    ratio = _searches_per_view()
    metrics = [
        lit(1),
        col("session_id").isNotNull(),
        _session_length(),
        ratio.isNotNull(),
        zeroifnull(ratio),
    ]
    return {
        name: metric.cast("long") * weight
        for name, metric in zip(DAY_SUMS, metrics, strict=True)
    }


def day_totals(contributions: DataFrame) -> DataFrame:
    """Sum session contributions and select the recipe with the highest count for each ``event_day``.

    An input row may hold session contributions, a recipe count or both, so the output can be re-aggregated.
    """
    recipe_rank = struct(
        (-col("total_views")).alias("rank"), "recipe_id", "total_views"
    )
    top_recipe = F.min(when(col("recipe_id").isNotNull(), recipe_rank))
    dated = contributions.filter(col("event_day").isNotNull())
    return dated.groupBy("event_day").agg(
        *[F.sum(name).alias(name) for name in DAY_SUMS],
        *[top_recipe[name].alias(name) for name in ("recipe_id", "total_views")],
    )


def summarize_days(events: DataFrame) -> DataFrame:
    """Compute daily totals from distinct events, counting sessions by start date and recipes by event date.

    Grouping sets compute both aggregations in a single pass over the events.
    """
    grouped = (
        events.withColumn("day", to_calendar_date("event_timestamp"))
        .groupingSets(
            [["session_id"], ["day", "recipe_id"]], "session_id", "day", "recipe_id"
        )
        .agg(
            *_session_aggregates(),
            count("*").alias("total_views"),
            grouping("day").alias("is_session"),
        )
        .withColumn("event_day", to_calendar_date("min_event_timestamp"))
    )
    return day_totals(grouped.withColumns(session_contributions(col("is_session"))))


def daily_report(totals: DataFrame, recipes: DataFrame) -> DataFrame:
    """Build the report from daily totals, omitting days with no session starts or no known top recipe."""
    return (
        totals.filter(col("sessions") > 0)
        .join(recipes, "recipe_id")
        .select(
            "event_day",
            col("named_sessions").alias("total_sessions"),
            rounded_ratio(col("length_sum"), col("sessions")).alias(
                "average_session_length"
            ),
            try_divide("ratio_sum", "rated_sessions").alias(
                "avg_search_per_recipe_per_day"
            ),
            col("recipe_name").alias("days_top_recipe"),
        )
    )

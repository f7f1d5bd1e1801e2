"""Jobs that publish their results for downstream consumers.

Each job overwrites its tables under ``output_dir`` and returns results read back from them. If ``output_dir``
is omitted, the job does a trial run, writing to a scratch directory that lasts for the application's lifetime.
"""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from larder.functions.clock import to_calendar_date
from larder.functions.payload import is_json_object
from larder.operators.events import EVENT_COLUMNS, EVENT_SCHEMA, parse_log
from larder.operators.reshape import union_by_name
from larder.plans.campaign import recipe_recommendation
from larder.plans.event_log import event_payload_sample, read_log
from larder.plans.geocoding import customer_anchor_distances
from larder.plans.orders import top_urgent_parts
from larder.plans.sessions import daily_session_report
from larder.plans.suppliers import nearest_supplier
from larder.session import run_concurrently
from larder.sources.files import write_text
from larder.sources.scratch import (
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
)
from larder.sources.stored import CsvTable, SnapshotTable
from larder.sources.tables import SCHEMAS, validate_table_schemas

REPORTS = (
    nearest_supplier,
    recipe_recommendation,
    customer_anchor_distances,
    event_payload_sample,
    daily_session_report,
    top_urgent_parts,
)
CAMPAIGN_INPUTS = (
    "customer_data",
    "customer_address",
    "us_cities",
    "customer_survey",
    "recipe_tags",
    "recipe",
)
REPORT_INPUTS = (
    *CAMPAIGN_INPUTS,
    "supplier_info",
    "website_activity",
    "customer",
    "orders",
    "lineitem",
)


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each report in ``REPORTS`` to a table of the same name and return the stored row counts.

    All input schemas are validated before anything is written.
    """
    validate_table_schemas(spark, data_dir, REPORT_INPUTS)
    output_dir = output_dir or create_scratch_folder(spark)

    def publish(report) -> DataFrame:
        published = SnapshotTable.store(
            report(spark, data_dir), f"{output_dir}/{report.__name__}"
        )
        return published.agg(
            lit(report.__name__).alias("report"), count("*").alias("row_count")
        )

    return union_by_name(
        run_concurrently(spark, [partial(publish, report) for report in REPORTS])
    )


def campaign_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the campaign as CSV to ``sendable``, routing rows without a usable email to ``unsendable``.

    ``manifest.json`` lists the files of both outputs, with paths relative to the manifest. It is written last, so
    consumers that read through it see one complete export, and a rerun switches both outputs at once.
    """
    validate_table_schemas(spark, data_dir, CAMPAIGN_INPUTS)
    output_dir = output_dir or create_scratch_folder(spark)
    is_sendable = coalesce(col("email").contains("@"), lit(False))
    with scratch_scope():
        campaign = materialize(recipe_recommendation(spark, data_dir, by_email=False))
        CsvTable.store(campaign.filter(~is_sendable), f"{output_dir}/unsendable")
        exported = CsvTable.store(
            campaign.filter(is_sendable), f"{output_dir}/sendable"
        )
    manifest = {
        name: [
            file.removeprefix(f"{output_dir}/")
            for file in CsvTable(spark, f"{output_dir}/{name}").files()
        ]
        for name in ("sendable", "unsendable")
    }
    write_text(spark, f"{output_dir}/manifest.json", json.dumps(manifest, indent=2))
    return exported


class LoadedLog:
    """Output tables of ``event_log_load`` under ``folder``. The events table is partitioned by day."""

    def __init__(self, spark: SparkSession, folder: str):
        reconciliation_schema = (
            "event_day date, status string, input_rows bigint, stored_rows bigint"
        )
        self.events = SnapshotTable(
            spark, f"{folder}/events", f"{EVENT_SCHEMA}, event_day date"
        )
        self.quarantine = SnapshotTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['website_activity']}, status string",
        )
        self.account = SnapshotTable(spark, f"{folder}/account", reconciliation_schema)


def event_log_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load deduplicated valid events into ``events``, partitioned by day, and invalid rows into ``quarantine``.

    Write and return the ``account`` table, which reconciles input and stored row counts by day and status.
    """
    validate_table_schemas(spark, data_dir, ["website_activity"])
    tables = LoadedLog(spark, output_dir or create_scratch_folder(spark))
    log = read_log(spark, data_dir)
    status = (
        when(col("event_timestamp").isNull(), "no_timestamp")
        .when(col("session_id").isNull(), "no_session")
        .when(~is_json_object("payload", "event_details"), "bad_payload")
        .when(col("event_type").isNull(), "no_event")
        .otherwise("loaded")
    )
    is_valid = col("status") == "loaded"
    # Materialize so the log is parsed only once. The intermediate table keeps raw payloads for rejected rows only.
    classified = materialize(
        parse_log(log)
        .withColumns(
            {"status": status, "event_day": to_calendar_date("event_timestamp")}
        )
        .withColumn("event_details", when(~is_valid, col("event_details")))
        .drop("payload")
    )
    valid_events = (
        classified.filter(is_valid).select(*EVENT_COLUMNS, "event_day").distinct()
    )
    rejected_events = classified.filter(~is_valid).select(*log.columns, "status")
    tables.events.replace(valid_events, partition_by=["event_day"])
    tables.quarantine.replace(rejected_events)

    reconciliation_dfs = [
        classified.select("event_day", "status", lit(True).alias("is_input")),
        tables.events.read().select("event_day", lit("loaded").alias("status")),
        tables.quarantine.read().select(
            to_calendar_date("event_timestamp").alias("event_day"), "status"
        ),
    ]
    tables.account.replace(
        union_by_name(reconciliation_dfs)
        .groupBy("event_day", "status")
        .agg(
            count("is_input").alias("input_rows"),
            count_if(isnull("is_input")).alias("stored_rows"),
        )
    )
    release(classified)
    return tables.account.read()

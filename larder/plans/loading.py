"""Ingest line item deliveries with schema drift: added, widened or missing columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from larder.sources.evolving import DELIVERY_COLUMN, EvolvingTable
from larder.sources.files import list_names
from larder.sources.scratch import create_scratch_folder
from larder.sources.tables import SCHEMAS


def line_item_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load numbered subfolders of line items into one table, quarantine invalid ones, and return control totals.

    Returns one row per delivery with its status and source row count. The other totals come from the target table:
    the row count, non-null tax and ship year counts, and the sum of line numbers. A rerun with the same
    ``output_dir`` is incremental and loads only new or changed subfolders.
    """
    table = EvolvingTable(
        spark, output_dir or create_scratch_folder(spark), SCHEMAS["lineitem"]
    )
    table.load(
        {
            int(name): f"{data_dir}/{name}"
            for name in list_names(spark, data_dir)
            if name.isdecimal()
        }
    )

    target_df = table.read()
    missing_columns = {"l_tax", "ship_year", "l_linenumber"} - {
        name.lower() for name in target_df.columns
    }
    agg_exprs = {
        "stored_rows": count("*"),
        "tax_values": count("l_tax"),
        "year_values": count("ship_year"),
        "line_number_sum": F.sum("l_linenumber").cast("long"),
    }
    padded_df = target_df.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("int"))
    )
    control_totals = padded_df.groupBy(DELIVERY_COLUMN).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    load_log = table.ledger.read().select(
        DELIVERY_COLUMN, "status", "problem_column", "delivered_rows"
    )
    return load_log.join(control_totals, DELIVERY_COLUMN, "left").fillna(
        0, list(agg_exprs)
    )

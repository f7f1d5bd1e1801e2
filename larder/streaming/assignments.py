"""Assign customers to their nearest supplier from a stream of addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larder.operators.delivery import DeliveryMap, suppliers_by_customer
from larder.operators.lookups import materialize_lookup
from larder.operators.places import address_towns
from larder.operators.spatial import closest_per_group
from larder.plans.suppliers import read_delivery_map
from larder.sources.stored import KeyedTable
from larder.streaming.job import StreamMergeJob


class StreamingAssignments(StreamMergeJob):
    """Maintain each customer's nearest supplier across all addresses received so far.

    Towns are assigned to suppliers once at startup, so each address needs only a lookup and a comparison with the
    stored row. Customer and assignment files outside a batch's customer ID range are skipped.
    """

    SCHEMA = "customer_id bigint, supplier_id bigint, distance_km double"
    source_table = "customer_address"

    def __init__(
        self, spark: SparkSession, delivery_map: DeliveryMap, job_dir: str | None = None
    ):
        super().__init__(spark, job_dir)
        self.customers = delivery_map.customers.select("customer_id")
        self.served_towns = materialize_lookup(delivery_map.served_towns())
        self.assignments = KeyedTable(
            spark,
            f"{self.job_dir}/assignments",
            self.SCHEMA,
            ["customer_id"],
            "customer_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return address_towns(stream)

    def absorb(self, batch: DataFrame, version: int) -> None:
        min_id, max_id = batch.agg(F.min("customer_id"), F.max("customer_id")).first()
        customers = self.customers.filter(col("customer_id").between(min_id, max_id))
        candidates = suppliers_by_customer(customers, batch, self.served_towns).drop(
            "choice"
        )
        existing = self.assignments.read(version - 1, batch.select("customer_id"))
        updated = closest_per_group(
            existing.unionByName(candidates), ["customer_id"], "supplier_id"
        )
        self.assignments.merge(version, updated.drop("choice"))

    def read(self) -> DataFrame:
        return self.assignments.read()


def stream_supplier_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the addresses as a stream, keeping each customer assigned to their nearest supplier."""
    return StreamingAssignments(
        spark, read_delivery_map(spark, data_dir), output_dir
    ).replay(data_dir)

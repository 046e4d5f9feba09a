"""JDBC reader for the CRM database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peakledger.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class CrmDatabase:
    """A JDBC connection to the CRM. The two growing tables are read in parallel over ``connections`` key ranges.

    ``table_names`` maps a source name, such as ``crm_customers``, to its database table name where the two differ.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the full table, selecting and casting columns to match its declared schema."""
        table = self.table_names.get(name, name)
        df = spark.read.jdbc(
            self.url,
            table,
            properties=dict(self.properties),
            **self._split(spark, name, table),
        )
        schema = StructType.fromDDL(RAW_SCHEMAS[name])
        return df.select(
            *(
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in schema
            )
        )

    def _split(self, spark: SparkSession, name: str, table: str) -> dict:
        if name == "crm_customers" and self.connections > 1:
            return {
                "predicates": build_uuid_range_predicates(
                    "customer_id", self.connections
                )
            }
        if name == "crm_enrollments":
            bounds_query = f"(SELECT MIN(enrollment_id) AS low, MAX(enrollment_id) AS high FROM {table}) bounds"
            low, high = spark.read.jdbc(
                self.url, bounds_query, properties=dict(self.properties)
            ).first()
            if low is not None:
                return dict(
                    column="enrollment_id",
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        return {}


def build_uuid_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Return ``num_partitions`` SQL predicates that split UUID strings evenly. Any value matches exactly one."""
    boundaries = [
        f"'{i * 0x10000 // num_partitions:04x}'" for i in range(1, num_partitions)
    ]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]

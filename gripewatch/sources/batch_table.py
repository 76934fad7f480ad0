"""An append-only table with idempotent batch writes, for exactly-once output when batches are retried."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gripewatch.operators.small_tables import empty_table
from gripewatch.runtime import files
from gripewatch.schemas import LONG, schema_of


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A Parquet table partitioned by batch ID. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` to the partition for `batch_id`."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        if before == 0 or not files.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        df = self.spark.read.schema(
            StructType([*self.schema, *schema_of(batch_id=LONG)])
        ).parquet(self.path)
        return (df.filter(col("batch_id") < before) if before else df).select(
            *self.schema.names
        )

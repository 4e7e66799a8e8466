"""JDBC access to relational tables, such as those of a deployment being migrated to Spark."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.tables import Table


class Database:
    """Reads declared tables over JDBC. The JDBC driver jar must be on Spark's classpath."""

    def __init__(
        self, spark: SparkSession, url: str, connections: int = 16, **properties: str
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self.properties = properties

    def has(self, table: Table) -> bool:
        exists_query = f"(SELECT table_name FROM information_schema.tables WHERE table_name = '{table.name}') listed"
        return not self.spark.read.jdbc(
            self.url, exists_query, properties=self.properties
        ).isEmpty()

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema, range-partitioned on ``id`` if it has that column.

        The explicit schema also allows a numeric column containing NaN to be read as a double.
        """
        partitioning = {}
        if "id" in table.columns:
            bounds_query = (
                f"(SELECT min(id) AS low, max(id) AS high FROM {table.name}) bounds"
            )
            min_id, max_id = self.spark.read.jdbc(
                self.url, bounds_query, properties=self.properties
            ).first()
            if min_id is not None:
                partitioning = {
                    "column": "id",
                    "lowerBound": min_id,
                    "upperBound": max_id + 1,
                    "numPartitions": self.connections,
                }
        options = {
            "fetchsize": "10000",
            "customSchema": table.schema,
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table.name, properties=options, **partitioning
        ).select(table.columns)

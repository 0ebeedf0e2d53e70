"""A batch store backed by a MongoDB collection. Requires the MongoDB Spark connector (10 or later) on the classpath."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


@dataclass(frozen=True)
class MongoCollection:
    """Upserts documents by ``id_fields``, so retrying a batch is idempotent."""

    spark: SparkSession
    uri: str = field(repr=False)
    database: str
    collection: str
    schema: StructType
    id_fields: Sequence[str]

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, tagging each document with ``batch_id``."""
        (
            df.select(
                *self.schema.names, F.lit(batch_id).cast("long").alias("batch_id")
            )
            .write.format("mongodb")
            .options(
                **self._address(),
                operationType="replace",
                idFieldList=",".join(self.id_fields)
            )
            .mode("append")
            .save()
        )

    def is_empty(self) -> bool:
        """Return True if the collection has no documents."""
        return self.read().isEmpty()

    def read(self) -> DataFrame:
        """Read all documents. The connector pushes filters and projections down to the database."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        return (
            self.spark.read.format("mongodb")
            .schema(schema)
            .options(**self._address())
            .load()
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the documents of one batch."""
        return self.read().where(F.col("batch_id") == batch_id)

    def _address(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
        }

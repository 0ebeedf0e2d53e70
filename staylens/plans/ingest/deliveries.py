"""Incremental ingestion of CSV files with varying headers into a single event table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from staylens.schema import EVENT_FIELDS, struct_of
from staylens.sources.csv_files import cell, read_csv_records
from staylens.sources.event_files import RecordCounts, accepted_records
from staylens.stores.batch_log import BatchLog
from staylens.stores.run_ledger import FileLedger

log = logging.getLogger(__name__)

_RECORDS_SCHEMA = struct_of(
    file_name=StringType(),
    header_columns=IntegerType(),
    **dict.fromkeys(EVENT_FIELDS, StringType()),
    other_cells=ArrayType(struct_of(column=StringType(), text=StringType())),
)


class CsvDeliveries:
    """Table at ``path`` storing each record's event fields as strings, plus non-empty values from extra columns."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = FileLedger(spark, f"{path}/loaded_files")
        self._records = BatchLog(
            spark, f"{path}/records", _RECORDS_SCHEMA, id_column="delivery"
        )

    def load(self, csv_path: str) -> RecordCounts:
        """Load new files from ``csv_path``, completing any interrupted load first."""
        named_cells = F.arrays_zip(
            F.col("header").alias("column"), F.col("cells").alias("text")
        )
        extra_cells = F.filter(
            named_cells,
            lambda entry: (entry["text"] != "") & ~entry["column"].isin(*EVENT_FIELDS),
        )
        columns = {name: cell(name) for name in EVENT_FIELDS}
        columns |= {"header_columns": F.size("header"), "other_cells": extra_cells}

        counts = RecordCounts()
        for delivery_id, files in self._files.runs(
            csv_path, self._records.next_batch_id()
        ):
            observation = Observation()
            records = accepted_records(
                read_csv_records(self._records.spark, files, EVENT_FIELDS), observation
            )
            self._records.write_batch(records.withColumns(columns), delivery_id)
            counts += RecordCounts(**observation.get)
        log.info("Loaded %d records and rejected %d", counts.accepted, counts.rejected)
        return counts

    def read(self) -> DataFrame:
        """Return all loaded records with their ``delivery`` id."""
        return self._records.read()

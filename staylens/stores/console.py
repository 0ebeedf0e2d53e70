"""A sink that prints batches to the console."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.workspace import materialize


@dataclass(frozen=True)
class ConsoleDisplay:
    """Prints each batch without truncating values. If ``limit`` is set, reports how many rows were omitted.

    Rows are fetched one partition at a time, whereas Spark's built-in console sink collects the whole batch.
    """

    order: Sequence[Column]
    limit: int | None = None

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Print a batch. It is fully materialized once, which a stateful stream needs to commit its state."""
        batch_df = materialize(df)
        string_columns = [
            F.coalesce(batch_df[name].cast("string"), F.lit("NULL"))
            for name in batch_df.columns
        ]
        count, *max_lengths = batch_df.agg(
            F.count("*"), *(F.max(F.length(column)) for column in string_columns)
        ).first()
        widths = [
            max(len(name), length or 0)
            for name, length in zip(batch_df.columns, max_lengths)
        ]
        line = F.concat_ws(
            " | ",
            *(
                F.rpad(column, width, " ")
                for column, width in zip(string_columns, widths)
            ),
        )

        print(f"Batch {batch_id}: {count} rows")
        print(" | ".join(map(str.ljust, batch_df.columns, widths)))
        sorted_df = batch_df.orderBy(*self.order)
        for (text,) in (
            (sorted_df if self.limit is None else sorted_df.limit(self.limit))
            .select(line)
            .toLocalIterator()
        ):
            print(text)
        if self.limit is not None and count > self.limit:
            print(f"{count - self.limit} more rows are not shown.")

    def is_empty(self) -> bool:
        """Always return True: the console persists nothing."""
        return True

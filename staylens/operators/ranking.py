"""Top-N operators. Both apply the limit within each input partition before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``position``."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= count)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows overall, with a 1-based ``position``."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )

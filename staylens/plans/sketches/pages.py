"""Heavy-hitter page detection that avoids aggregating the long tail of one-off URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.session import get_shuffle_partitions
from staylens.sources import tables
from staylens.workspace import materialize


def find_frequent_pages(events: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return hit counts for pages with at least ``1 / inverse_support`` of all requests, ignoring query strings.

    The first pass uses a fixed number of counters per task to find a superset of the frequent pages. The second
    pass counts only those candidates, which removes false positives and gives exact hit counts.
    """
    page = F.substring_index("page_url", "?", 1)
    requests = events.where(all_not_null("page_url")).select(
        page.alias("page"), F.xxhash64(page).alias("page_hash")
    )
    # One set of counters per core rather than per input split keeps the final merge small.
    hashes = requests.select("page_hash").coalesce(
        get_shuffle_partitions(events.sparkSession)
    )
    candidates = hashes.freqItems(
        ["page_hash"], support=1 / (inverse_support + 1)
    ).first()[0]

    is_candidate = F.expr(
        f"page_hash IN ({', '.join(f'{value}L' for value in candidates) or 'NULL'})"
    )
    candidate_page = F.when(is_candidate, F.col("page")).alias("page")
    counts = materialize(
        requests.groupBy(candidate_page).agg(F.count("*").alias("hits"))
    )
    return counts.where(
        all_not_null("page")
        & (F.col("hits") * inverse_support >= counts.agg(F.sum("hits")).scalar())
    )


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that receive at least 0.1% of all requests."""
    return find_frequent_pages(tables.raw_events(spark, data_dir))

"""Join document windows against a benchmark whose items share a lot of boilerplate.

Thousands of items may start with the same instruction or use the same template. A plain join would pair each of them
with every document containing that boilerplate. Instead, items with equivalent boilerplate form an equivalence class,
and one representative per class is joined to the documents. The other items are joined to a document only if it
matches one of their non-boilerplate windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.skew import salted_join
from staylens.workspace import materialize


def join_windows(
    doc_windows: DataFrame, item_windows: DataFrame, boilerplate_threshold: int
) -> DataFrame:
    """Join the windows of each ``doc`` with those of each benchmark ``item`` on ``window``.

    A window that occurs more than ``boilerplate_threshold`` times in ``item_windows`` is boilerplate. ``n_items`` is
    the size of the class that a row's item represents, or 1 if it represents only itself.
    """
    item_windows = item_windows.withColumn("n_items", F.lit(1).cast("long"))
    frequent_windows = (
        item_windows.groupBy("window")
        .agg(F.count("*").alias("uses"))
        .where(F.col("uses") > boilerplate_threshold)
    )
    if frequent_windows.isEmpty():
        return salted_join(doc_windows, item_windows, ["window"])
    flagged = materialize(
        salted_join(item_windows, frequent_windows, ["window"], "left")
    )
    boilerplate = flagged.where(F.col("uses").isNotNull()).drop("uses")

    specific_matches = materialize(
        salted_join(
            doc_windows, flagged.where(F.col("uses").isNull()).drop("uses"), ["window"]
        )
    )
    candidate_windows = salted_join(
        materialize(specific_matches.select("doc", "item").distinct()),
        boilerplate,
        ["item"],
    )
    boilerplate_matches = salted_join(doc_windows, candidate_windows, ["doc", "window"])
    representative_matches = salted_join(
        doc_windows,
        boilerplate.drop("n_items").join(
            _select_class_representatives(boilerplate), "item"
        ),
        ["window"],
    )
    return specific_matches.unionByName(boilerplate_matches).unionByName(
        representative_matches
    )


def _select_class_representatives(boilerplate: DataFrame) -> DataFrame:
    """Return the shortest ``item`` of each equivalence class, and the class size as ``n_items``.

    Items in a class have the same boilerplate windows at the same relative offsets, and equal values in the same
    slots, so any document matches their boilerplate equally well. The shortest is chosen because a match covers the
    largest fraction of it.
    """
    template_values = F.filter("values", lambda _: ~F.col("is_verbatim")).alias(
        "values"
    )
    items = boilerplate.groupBy("item").agg(
        F.sort_array(
            F.collect_set(F.struct("position", "window", "n_tokens", template_values))
        ).alias("windows"),
        F.min("position").alias("first"),
        F.min("n_tokens").alias("length"),
    )
    layout = F.transform(
        "windows",
        lambda x: F.array(
            x["window"], x["position"] - F.col("first"), x["n_tokens"] - F.col("length")
        ),
    )
    classes = items.groupBy(
        layout.alias("layout"), _repeats(F.flatten("windows.values")).alias("repeats")
    )
    shortest_item = F.min(F.struct("length", "item"))["item"].alias("item")
    return classes.agg(shortest_item, F.count("*").alias("n_items")).select(
        "item", "n_items"
    )


def _repeats(values: Column) -> Column:
    """Pair each value's index with that of its next occurrence, encoding the equality pattern without the values."""
    indexed = F.sort_array(
        F.transform(values, lambda value, index: F.array(value, index))
    )
    shifted = F.slice(indexed, 2, F.size(indexed))
    pairs = F.zip_with(
        indexed,
        shifted,
        lambda left, right: F.when(left[0] == right[0], F.array(left[1], right[1])),
    )
    return F.sort_array(F.array_compact(pairs))

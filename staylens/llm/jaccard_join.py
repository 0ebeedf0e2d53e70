"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

Identical texts are deduplicated, and each text's shingles are ordered rarest first (``shingles``). Sets are joined on
their prefix shingles (``set_tiles``). Candidate pairs are pruned by length, position and suffix filters, and the
rest are verified (``set_blocks``). Shingles are compared by 58-bit hashes.

A large cluster has a quadratic number of edges, but only a few are needed to connect it. A preliminary pass therefore
finds such clusters, and pairs already known to be in the same component are skipped unless ``count_links`` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.key_filter import split_by_bloom_filter, exclude_doc_ids
from staylens.llm.set_tiles import TiledJoin
from staylens.llm.shingles import build_frequency_ordered_sets
from staylens.llm.tables import select_id_and_text
from staylens.operators.components import connected_components
from staylens.operators.skew import salted_join
from staylens.workspace import materialize

# Minimum neighbors a text needs within one tile to be assigned to a component that gets dedicated blocks.
_WELL_CONNECTED_THRESHOLD = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.

    Each document becomes a set of shingles of ``shingle_size`` words, with A-Z lowercased; a shorter text is a single
    shingle. Two rows are linked if their Jaccard similarity is at least ``threshold_pct`` percent.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the rows linked to this one.

    A null or blank text has no shingles and no links. Duplicate input rows are all returned and linked to each other.
    Null ids are included, but null is the ``component_id`` only if the component has no other id.
    """
    if not 0 < threshold_pct <= 100 or shingle_size < 1:
        raise ValueError(
            "The similarity must be from 1 to 100 percent, and a shingle needs a word."
        )
    texts = select_id_and_text(docs).withColumn(
        "digest", F.unhex(F.sha2("text", 256)).substr(1, 16)
    )
    fingerprints = materialize(
        texts.select("doc_id", "digest", F.octet_length("text").alias("bytes"))
    )
    group_aggs = [
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
    ]
    by_digest = materialize(fingerprints.groupBy("digest").agg(*group_aggs))

    duplicate_digests = by_digest.where(F.col("copies") > 1).select("digest")
    candidates, unique = split_by_bloom_filter(
        texts.drop("doc_id"), F.col("digest"), duplicate_digests
    )
    total_bytes = by_digest.agg(F.sum("bytes")).first()[0] or 0
    sets = materialize(
        build_frequency_ordered_sets(
            unique.union(candidates.distinct()),
            total_bytes,
            shingle_size,
            threshold_pct,
        )
    )
    metadata = materialize(by_digest.drop("bytes").join(sets.drop("shared"), "digest"))
    can_match = F.col("family").isNotNull()
    edges = _build_similarity_edges(
        sets.where(can_match), metadata.where(can_match), threshold_pct, count_links
    )

    nodes = metadata.selectExpr(
        "digest AS node", "first_id", "size AS n_shingles", "copies - 1 AS n_links"
    )
    if count_links:
        edges = materialize(edges)
        degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        nodes = nodes.join(degrees, "node", "left").withColumn(
            "n_links", F.expr("n_links + coalesce(partners, 0)")
        )
    components = materialize(connected_components(nodes, edges, named_by="first_id"))
    has_words = F.col("n_shingles") > 0
    result = salted_join(
        fingerprints.selectExpr("doc_id", "digest AS node"), components, ["node"]
    ).select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("component"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, preserving all columns.

    Blank texts are all kept. Rows that share an id, including null, are one document and are kept or dropped together.
    """
    components = find_near_duplicates(docs, shingle_size, threshold_pct)
    duplicates = components.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return exclude_doc_ids(docs, materialize(duplicates.select("doc_id")))


def _build_similarity_edges(
    sets: DataFrame, metadata: DataFrame, threshold_pct: int, count_links: bool
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges with the same connected components as the full similarity graph."""
    join = TiledJoin.of(
        sets,
        metadata.withColumn("component", F.lit(None).cast("binary")),
        threshold_pct,
    )
    if count_links or not join.crowded:
        return join.all_links()
    initial_edges = materialize(join.scouted_links())
    component = F.max(F.struct("precedence", "neighbour"))["neighbour"].alias(
        "component"
    )
    known_components = (
        initial_edges.where(F.col("partners") >= _WELL_CONNECTED_THRESHOLD)
        .groupBy(F.col("node").alias("digest"))
        .agg(component)
    )
    return initial_edges.union(
        TiledJoin.of(
            sets,
            materialize(metadata.join(known_components, "digest", "left")),
            threshold_pct,
        ).all_links()
    )

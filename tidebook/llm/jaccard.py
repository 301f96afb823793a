"""Exact Jaccard similarity self-join and near-duplicate grouping of documents by word shingles.

Candidate pairs are sets that share a token-combination signature (see ``prefixes``), and each pair is verified
against the full sets. Identical shingle sets are deduplicated up front, so exact duplicates add almost no cost.

All functions read ``doc_id`` and ``text``. ASCII letters are lowercased, and words are split on ASCII whitespace.
Text shorter than the shingle size becomes a single shingle. Null or blank text has no shingles and never matches.
Rows are evaluated individually, even if their ids are duplicated or null. Empty input produces an empty result.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from tidebook.llm.joins import hash_key, lookup_join, temp_column_name
from tidebook.llm.shingle_index import JaccardSettings, index_shingles
from tidebook.operators.components import find_connected_components
from tidebook.session import broadcast_if_small, materialize

# Approximate number of sets per tile when a long posting list is split for a join.
_TILE = 1_000
_SET = ["fingerprint", "size"]
# Key of a block: a large number of equally sized sets already known to belong to the same group.
_CROWD = ["other_root", "other_size"]


class SimilarTexts(NamedTuple):
    """Similarity join result. ``links`` (``doc_id``, ``other_id``, ``jaccard``) pairs the representatives of distinct
    shingle sets. ``members`` (``doc_id``, ``representative_id``) maps each non-blank text to its set's minimum id.
    """

    links: DataFrame
    members: DataFrame


def find_similar_texts(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> SimilarTexts:
    """Find all similar pairs of distinct texts. If only groups are needed, ``near_duplicate_groups`` is far cheaper."""
    members, sets = index_shingles(documents, settings)
    members = members.filter("size > 0")
    min_ids = materialize(
        members.groupBy(*_SET).agg(
            F.min("doc_id").alias("value"), count("*").alias("rows")
        )
    )
    node_doc_ids = sets.join(min_ids, _SET).select("node", "value")
    pairs = _pairs_across_groups(
        _explode_postings(sets).withColumn("root", col("node")), sets, settings
    )
    links = (
        _verified(pairs, sets, settings.threshold)
        .join(node_doc_ids.toDF("node", "one"), "node")
        .join(node_doc_ids.toDF("other", "two"), "other")
        .select(
            least("one", "two").alias("doc_id"),
            greatest("one", "two").alias("other_id"),
            "jaccard",
        )
        .distinct()
    )
    members = lookup_join(
        members,
        struct(*_SET),
        min_ids.withColumn("key", struct(*_SET)),
        "representative_id",
    )
    return SimilarTexts(links, members.select("doc_id", "representative_id"))


def near_duplicate_groups(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    ``component_id`` is the minimum id in the row's connected component of near duplicates, or null if all of its ids
    are null. ``component_size`` is the component's row count.
    """
    members, groups = _build_groups(documents, settings)
    return lookup_join(members, struct(*_SET), groups, "group").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("group.first.doc_id", "doc_id").alias("component_id"),
        coalesce("group.rows", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns."""
    members, groups = _build_groups(documents, settings)
    grouped = lookup_join(members, struct(*_SET), groups, "group").filter(
        "group IS NOT NULL"
    )
    is_representative = expr(
        "doc_id <=> group.first.doc_id AND text_hash = group.first.text_hash"
    )
    keep_flags = grouped.groupBy(hash_key("doc_id", "text_hash").alias("key")).agg(
        bool_or(is_representative).alias("value"), count("*").alias("rows")
    )
    key_col = temp_column_name()
    keep_col = temp_column_name()
    keyed = documents.withColumn(
        key_col,
        hash_key(col("doc_id").cast("long"), xxhash64(col("text").cast("string"))),
    )
    flagged = lookup_join(keyed, col(key_col), keep_flags, keep_col)
    # A group's representative row may itself have exact duplicates.
    representatives = flagged.filter(col(keep_col)).dropDuplicates([key_col])
    return (
        flagged.filter(col(keep_col).isNull())
        .unionByName(representatives)
        .drop(key_col, keep_col)
    )


def _build_groups(
    documents: DataFrame, settings: JaccardSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the members and a lookup table with the ``first`` member and ``rows`` count of each multi-row group.

    The first pass compares each set with the leaders of its posting lists, which connects a group of near duplicates
    in linear time. The second pass checks only candidates not yet connected, since no others can change a group.
    """
    members, sets = index_shingles(documents, settings)
    roots = find_connected_components(
        _verified(
            _pairs_with_leaders(sets, settings.threshold), sets, settings.threshold
        )
    )
    labeled = sets.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    cross_edges = _verified(
        _pairs_across_groups(_explode_postings(labeled, "root"), sets, settings),
        sets,
        settings.threshold,
    )
    merged = find_connected_components(
        cross_edges.selectExpr("root AS node", "other_root AS other")
    ).toDF("root", "merged")
    labels = labeled.join(merged, "root", "left").select(
        *_SET, coalesce("merged", "root").alias("root")
    )

    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    )
    set_stats = (
        members.filter("size > 0")
        .groupBy(*_SET)
        .agg(representative.alias("first"), count("*").alias("rows"))
    )
    set_stats = materialize(
        set_stats.join(labels, _SET, "left").filter("root IS NOT NULL OR rows > 1")
    )
    by_root = set_stats.filter("root IS NOT NULL").groupBy(col("root").alias("key"))
    totals = by_root.agg(
        expr("struct(min(first) AS first, sum(rows) AS rows) AS value"),
        count("*").alias("rows"),
    )
    groups = lookup_join(set_stats, col("root"), totals, "value")
    groups = groups.withColumn(
        "value", coalesce("value", struct("first", "rows"))
    ).filter("value.rows > 1")
    return members, groups.select(struct(*_SET).alias("key"), "value", "rows")


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _passes_positional_filter(threshold: Fraction) -> Column:
    """Check whether the overlap upper bound for two postings of the same signature meets the threshold."""
    return _meets_threshold(
        least("reach", "other_reach"), col("size"), col("other_size"), threshold
    )


def _explode_postings(sets: DataFrame, *columns: str) -> DataFrame:
    entries = inline(arrays_zip("signatures", "reaches")).alias("signature", "reach")
    return sets.select("node", "size", *columns, entries)


def _pairs_with_leaders(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each posting with its list's leader: the set with the highest overlap upper bound relative to its size."""
    postings = _explode_postings(sets)
    leader = struct(
        (col("reach") / col("size")).alias("room"),
        col("node").alias("other"),
        col("size").alias("other_size"),
        col("reach").alias("other_reach"),
    )
    list_stats = postings.groupBy("signature").agg(
        F.max(leader).alias("leader"), count("*").alias("length")
    )
    # Materializing forces a new shuffle of the small side, which lets Spark split partitions skewed by long lists.
    leaders = materialize(
        list_stats.filter("length > 1").select("signature", "leader.*").drop("room")
    )
    pairs = (
        postings.join(leaders, "signature")
        .filter(_passes_positional_filter(threshold))
        .filter("node <> other")
    )
    return pairs.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    ).distinct()


def _pairs_across_groups(
    postings: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return all candidate pairs with different roots, as ``node``, ``root``, ``other`` and ``other_root``.

    The largest group in a posting list is never self-joined: only sets outside it are on the probe side. A probe is
    joined with a block's members (see ``_CROWD``) only if it is similar enough to the block as a whole. This also
    avoids a pairwise comparison of two large groups that are similar but below the threshold.
    """
    threshold = settings.threshold
    list_stats = (
        postings.groupBy("signature", "root")
        .agg(
            count("*").alias("length"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("signature")
        .agg(
            count("*").alias("groups"),
            max_by("root", "length").alias("largest"),
            ceil(F.sum("length") / _TILE).alias("tiles"),
            F.min("size").alias("other_size"),
            F.max("reach").alias("other_reach"),
        )
    )
    candidates = postings.join(
        broadcast_if_small(list_stats.filter("groups > 1")), "signature"
    ).filter(_passes_positional_filter(threshold))
    candidates = materialize(
        candidates.selectExpr(
            "signature",
            "node",
            "root",
            "size",
            "reach",
            "tiles",
            "root = largest AS settled",
        )
    )
    probes = candidates.filter("NOT settled").drop("settled")
    targets = candidates.selectExpr(
        "signature",
        "pmod(xxhash64(node), tiles) AS tile",
        "node AS other",
        "root AS other_root",
        "size AS other_size",
        "reach AS other_reach",
        "settled",
    )
    members = targets.select(col("other").alias("node"), *_CROWD).distinct()
    set_counts = members.groupBy(*_CROWD).agg(count("*").alias("sets"))
    blocks = broadcast_if_small(
        set_counts.filter(col("sets") >= settings.crowd_sets).drop("sets")
    )
    block_postings = (
        targets.select("signature", *_CROWD, "settled").distinct().join(blocks, _CROWD)
    )
    remaining_targets = targets.join(blocks, _CROWD, "left_anti")

    is_canonical = expr("settled OR root < other_root")
    all_tiles = expr("explode(sequence(0, tiles - 1))")
    block_probes = probes.join(block_postings, "signature").filter(is_canonical)
    block_matches = _filter_by_group_union(
        block_probes.select("node", *_CROWD), members, sets, threshold
    )
    matched_probes = block_probes.join(
        block_matches, ["node", *_CROWD], "left_semi"
    ).drop("settled")
    block_pairs = matched_probes.withColumn("tile", all_tiles).join(
        targets, ["signature", "tile", *_CROWD]
    )
    other_pairs = (
        probes.withColumn("tile", all_tiles)
        .join(remaining_targets, ["signature", "tile"])
        .filter(is_canonical)
    )
    pairs = block_pairs.unionByName(other_pairs).filter(
        _passes_positional_filter(threshold)
    )
    return pairs.select("node", "root", "other", "other_root").distinct()


def _filter_by_group_union(
    block_probes: DataFrame, members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep (set, block) pairs that could meet the threshold, bounding overlap by the union of the block's shingles."""

    def explode_shingles(df: DataFrame) -> DataFrame:
        return sets.join(df, "node").select(
            "node", "size", *_CROWD, explode("shared").alias("shingle")
        )

    block_probes = broadcast_if_small(block_probes.distinct())
    block_members = members.join(block_probes.select(*_CROWD).distinct(), _CROWD)
    block_shingles = (
        explode_shingles(broadcast_if_small(block_members))
        .select(*_CROWD, "shingle")
        .distinct()
    )
    return (
        explode_shingles(block_probes)
        .join(broadcast_if_small(block_shingles), [*_CROWD, "shingle"], "left_semi")
        .groupBy("node", "size", *_CROWD)
        .agg(count("*").alias("overlap"))
        .filter(
            _meets_threshold(
                least("overlap", "other_size"),
                col("size"),
                col("other_size"),
                threshold,
            )
        )
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``jaccard``. Only ``shared`` shingles can intersect."""
    pairs = materialize(pairs)
    pair_nodes = broadcast_if_small(
        pairs.select(explode(array("node", "other")).alias("node"))
    )
    pair_sets = sets.join(pair_nodes, "node", "left_semi").select(
        "node", "size", "shared"
    )
    joined = pairs.join(pair_sets, "node").join(
        pair_sets.toDF("other", "other_size", "other_shared"), "other"
    )
    # Wrapping the count in explode stops Spark from recomputing the intersection at every reference.
    overlap = explode(
        array(F.size(array_intersect("shared", "other_shared")).cast("long"))
    )
    overlaps = joined.select(
        *pairs.columns, "size", "other_size", overlap.alias("overlap")
    )
    matches = overlaps.filter(
        _meets_threshold(col("overlap"), col("size"), col("other_size"), threshold)
    )
    return matches.select(
        *pairs.columns, expr("overlap / (size + other_size - overlap)").alias("jaccard")
    )

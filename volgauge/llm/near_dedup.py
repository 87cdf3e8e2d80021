"""Near-duplicate clustering with bottom-k MinHash sketches.

1. Collapse identical texts into one node, with one sketch per node.
2. Build an inverted index of sketch values. Similar sketches differ in few values, so they share the posting list of
   one of their rarest values (prefix filtering). Boilerplate is only indexed for texts that contain little else.
3. Merge posting lists with the same pivot (their most typical member) into a neighbourhood. Comparing a few probes
   with all its members connects a group of near duplicates of any size in linear time.
4. If members are still in different components, compare those outside the largest component with the rest, so no edge
   is missed. Comparisons run in tiles of bounded size and skip pairs that are already in the same component.

Every comparison filters on the union sketch and then verifies exact Jaccard similarity. Only the texts that
verification may need are fetched, and they are fetched once.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from volgauge.llm.components import connected_components
from volgauge.llm.frames import (
    deduplicate_by_group,
    broadcast_if_small,
    integer_divide,
    unused_column_names,
    text_or_empty,
)
from volgauge.llm.sketches import SimilaritySettings
from volgauge.llm.texts import to_byte_strings
from volgauge.llm.workers import prepare_workers
from volgauge.operators.sizing import get_shuffle_partitions
from volgauge.sources.parquet import write_table
from volgauge.sources.scratch import materialize, scratch_folder, scratch_scope

_RANDOM_PROBES = 8
# Approximate limits on the number of texts and shingles on each side of a tile.
_BLOCK_TEXTS = 100
_BLOCK_SHINGLES = 200_000
_TILE_KEY = ("pivot", "probe_block", "member_block")


def mark_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``component_size`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals the row's id.
    Null, empty and blank texts match nothing. Texts are never truncated. Duplicate rows get the same result and each
    counts towards the size. Null ids sort last, so ``component_id`` is null only if the component has no other id.
    """
    return _materialise_duplicate_flags(documents, settings).drop("digest", "component")


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one unchanged row per ``mark_near_duplicates`` component, the one with the smallest id."""
    key_col, component_col = unused_column_names(documents, "key", "class")
    keyed = documents.withColumn(
        key_col, F.struct("doc_id", _text_digest().alias("digest"))
    )
    flags = _materialise_duplicate_flags(documents, settings).filter(
        "component_size > 1"
    )
    flags = flags.select(
        F.struct("doc_id", "digest").alias(key_col),
        F.col("component").alias(component_col),
        "kept",
    )
    # A tie-break is only needed when several rows share a component's smallest id.
    ties = broadcast_if_small(
        flags.filter("kept").groupBy(component_col).count().filter("count > 1")
    )
    tied_keys = broadcast_if_small(
        flags.filter("kept")
        .join(ties, component_col)
        .select(key_col, component_col)
        .distinct()
    )
    excluded_keys = broadcast_if_small(
        flags.filter("NOT kept")
        .select(key_col)
        .distinct()
        .union(tied_keys.select(key_col))
    )
    retained = keyed.join(excluded_keys, key_col, "anti").drop(key_col)
    if tied_keys.isEmpty():
        return retained
    return retained.union(
        deduplicate_by_group(keyed.join(tied_keys, key_col), F.col(component_col)).drop(
            key_col, component_col
        )
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _materialise_duplicate_flags(
    documents: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Write the duplicate flags, then clean up the sketches and all other intermediate tables."""
    path = f"{scratch_folder(documents.sparkSession)}/marks"
    with scratch_scope(documents.sparkSession):
        return write_table(_compute_duplicate_flags(documents, settings), path)


def _compute_duplicate_flags(
    documents: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("n_shingles long, sketch array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        return settings.sketch(texts)

    texts = documents.select(
        "doc_id", _text_digest().alias("digest"), text_or_empty().alias("text")
    )
    sketched = texts.withColumn("made", sketch("text")).select(
        "doc_id", "digest", "made.*"
    )
    rows = materialize(sketched.withColumn("row", F.monotonically_increasing_id()))
    has_words = F.col("n_shingles") > 0
    digest_groups = (
        rows.filter(has_words)
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("rows"))
    )
    rows = rows.join(
        broadcast_if_small(digest_groups.filter("rows > 1").drop("rows")),
        "digest",
        "left",
    )
    rows = rows.withColumn("node", F.coalesce("node", "row"))
    nodes = rows.filter(has_words & (F.col("node") == F.col("row")))

    clustered = _with_components(rows, _cluster_nodes(nodes, texts, settings))
    component_stats = clustered.groupBy("component").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    min_doc_id = F.coalesce("least", "doc_id")
    return clustered.join(
        broadcast_if_small(component_stats.filter("rows > 1")), "component", "left"
    ).select(
        "doc_id",
        "n_shingles",
        min_doc_id.alias("component_id"),
        min_doc_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
        "digest",
        "component",
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Find connected components in two passes: probe comparisons first, then any unresolved pairs."""
    members = _build_neighbourhoods(nodes, settings)
    member_nodes = broadcast_if_small(members.select("node").distinct())
    sketches = materialize(
        nodes.select("node", "digest", "sketch").join(member_nodes, "node")
    )
    sizes = broadcast_if_small(members.groupBy("pivot").count())
    is_sampled = F.pmod(F.xxhash64("pivot", "node"), "count") < _RANDOM_PROBES
    members = (
        members.join(sizes, "pivot")
        .withColumn("probe", is_sampled | (F.col("node") == F.col("pivot")))
        .drop("count")
    )
    candidates = _find_candidates(
        members.withColumn("component", F.col("node")), sketches, settings
    )
    remaining = members.filter(~F.col("probe"))
    needed_digests = (
        candidates.select("digest")
        .union(sketches.join(remaining, "node", "semi").select("digest"))
        .distinct()
    )
    texts = materialize(
        texts.select("digest", "text")
        .join(broadcast_if_small(needed_digests), "digest", "semi")
        .distinct()
    )
    components = connected_components(_verify_candidates(candidates, texts, settings))

    remaining = materialize(_with_components(remaining, components))
    by_pivot = remaining.groupBy("pivot", "component").count().groupBy("pivot")
    largest = by_pivot.agg(
        F.max(F.struct("count", "component")).component.alias("largest"),
        F.count("*").alias("n"),
    )
    unresolved = broadcast_if_small(largest.filter("n > 1"))
    if unresolved.isEmpty():
        return components
    remaining = remaining.join(unresolved, "pivot").withColumn(
        "probe", F.col("component") != F.col("largest")
    )
    edges = _verify_candidates(
        _find_candidates(remaining, sketches, settings), texts, settings
    )
    return connected_components(components.union(edges))


def _max_sketch_misses(settings: SimilaritySettings) -> Column:
    """Return the maximum number of a text's sketch values that can be missing from a similar text's sketch."""
    numerator, denominator = settings.threshold.as_integer_ratio()
    size = F.col("n_shingles")
    both_complete = size * denominator <= settings.sketch_size * numerator
    max_unshared = integer_divide(
        size * (denominator - numerator),
        F.when(both_complete, denominator).otherwise(numerator),
    )
    return F.least(max_unshared, F.lit(settings.tolerance))


def _build_neighbourhoods(nodes: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return ``pivot``, ``node`` and ``n_shingles`` such that any two similar nodes share a pivot."""
    sketch_values = nodes.select("node", F.explode("sketch").alias("value"))
    postings = sketch_values.join(
        materialize(sketch_values.groupBy("value").count().filter("count > 1")), "value"
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "value"))).getField(
        "value"
    )
    shared = (
        postings.groupBy("node")
        .agg(by_rarity.alias("values"))
        .join(nodes.select("node", "n_shingles"), "node")
    )
    n_unique = F.least("n_shingles", F.lit(settings.sketch_size)) - F.size("values")
    prefix = F.slice(
        "values",
        1,
        F.greatest(_max_sketch_misses(settings) + 1 - n_unique, F.lit(0)).cast("int"),
    )
    entries = materialize(
        shared.select(
            "node",
            "n_shingles",
            n_unique.alias("own"),
            F.explode(prefix).alias("value"),
        )
    )
    pivots = entries.groupBy("value").agg(
        F.min(F.struct("own", "node")).node.alias("pivot"), F.count("*").alias("n")
    )
    members = entries.join(materialize(pivots.filter("n > 1")), "value").select(
        "pivot", "node", "n_shingles"
    )
    return materialize(members.distinct())


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members across tiles so each probe-member pair of a neighbourhood belongs to exactly one tile."""
    load = F.greatest(F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_TEXTS))
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(F.col("probe"), load))).alias("probe_blocks"),
        F.ceil(F.sum(load)).alias("member_blocks"),
    )
    probe_block_id, member_block_id = (
        F.pmod(F.xxhash64("node"), name) for name in ("probe_blocks", "member_blocks")
    )

    def tile_key(probe_block: Column, member_block: Column) -> Column:
        return F.struct(
            probe_block.alias("probe_block"), member_block.alias("member_block")
        )

    member_tiles = F.transform(
        F.sequence(F.lit(0), F.col("probe_blocks") - 1),
        lambda block: tile_key(block, member_block_id),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), F.col("member_blocks") - 1),
        lambda block: tile_key(probe_block_id, block),
    )
    tiles = F.when(F.col("probe"), F.array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    replicated = members.join(broadcast_if_small(block_counts), "pivot").select(
        "*", F.inline(tiles)
    )
    is_probe_side = (F.col("probe") & (F.col("probe_block") == probe_block_id)).alias(
        "asks"
    )
    is_member_side = (F.col("member_block") == member_block_id).alias("answers")
    return replicated.select(
        *_TILE_KEY,
        "node",
        "n_shingles",
        "component",
        "probe",
        is_probe_side,
        is_member_side,
    )


def _group_by_tile(rows: DataFrame) -> GroupedData:
    return rows.repartition(get_shuffle_partitions(rows), *_TILE_KEY).groupBy(
        *_TILE_KEY
    )


def _find_candidates(
    members: DataFrame, sketches: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Find the probe-member pairs in each tile that pass the sketch filter."""
    tiles = _group_by_tile(_assign_tiles(members).join(sketches, "node"))
    schema = "pivot long, probe_block long, member_block long, node long, component long, digest binary"
    return materialize(
        tiles.applyInArrow(
            lambda tile: _find_tile_candidates(tile, settings),
            f"{schema}, partners array<long>",
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return enough edges between components to connect every candidate pair that passes the exact Jaccard check."""
    tiles = _group_by_tile(candidates.join(texts, "digest"))
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, settings), "node long, component long"
    )


def _find_tile_candidates(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Return the tile's rows that are in a candidate pair. Each pair is listed once, in a probe's ``partners``."""
    nodes, sizes, components, is_probe, is_probe_side, is_member_side = (
        tile[name].to_numpy()
        for name in ("node", "n_shingles", "component", "probe", "asks", "answers")
    )
    pair_mask = (
        is_probe_side[:, None]
        & is_member_side
        & (components[:, None] != components)
        & (~is_probe | (nodes[:, None] < nodes))
    )
    pairs = settings.plausible(tile["sketch"], sizes, np.argwhere(pair_mask))
    partners = pa.ListArray.from_arrays(
        np.searchsorted(pairs[:, 0], np.arange(len(nodes) + 1)), nodes[pairs[:, 1]]
    )
    rows = tile.select([*_TILE_KEY, "node", "component", "digest"]).append_column(
        "partners", partners
    )
    return rows.take(np.unique(pairs))


def _verify_tile(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Verify a tile's pairs on full shingle sets and map each merged component to its union-find root (smallest id)."""
    nodes = tile["node"].to_pylist()
    components = dict(zip(nodes, tile["component"].to_pylist(), strict=True))
    texts = dict(zip(nodes, to_byte_strings(tile["text"]), strict=True))
    get_shingles = cache(lambda node: settings.shingles(texts[node]))
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component)) is not None:
            parents[component] = parents.get(parent, parent)
            component = parent
        return component

    for node, partners in zip(nodes, tile["partners"].to_numpy(), strict=True):
        for partner in partners.tolist():
            smaller, larger = sorted(
                (find_root(components[node]), find_root(components[partner]))
            )
            if smaller != larger and settings.holds(
                get_shingles(node), get_shingles(partner)
            ):
                parents[larger] = smaller
    merged = list(parents)
    return pa.table(
        [pa.array(merged, pa.int64()), pa.array(map(find_root, merged), pa.int64())],
        ["node", "component"],
    )

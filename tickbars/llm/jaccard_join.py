"""Cluster documents by the exact Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets and filter out those with too little overlap to match.
2. Assign the candidates to blocks so that any two similar sets share at least one block.
3. Search each block, or each shard of a large block, with an inverted index. Sets that are already
   connected are not compared, so a cluster of near duplicates costs about one search per member.
4. In each large block, compare the sets outside the largest component against all shards.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickbars.llm.batches import add_computed_columns, as_lists, sanitize_text
from tickbars.llm.components import find_component_roots
from tickbars.llm.hot_keys import HotKeys
from tickbars.llm.jaccard_tiles import (
    PAIR_SCHEMA,
    find_connecting_links,
    find_similar_pairs,
)
from tickbars.llm.shingles import digest_of, compute_shingle_sets, prefilter_sets
from tickbars.llm.words import concat_runs
from tickbars.session import get_shuffle_partitions
from tickbars.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_count,
    materialize_with_aggregate,
    materialized,
)

# Fixed overhead added to each set's shingle count. Caps the sets per shard even if they are tiny.
_SET_WEIGHT = 1_000
_MIN_SHARD_WEIGHT = 64 * _SET_WEIGHT


def jaccard_components(
    docs: DataFrame,
    ngram_size: int = 5,
    threshold: float = 0.75,
    shard_weight: int = 500_000,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every ``doc_id, text`` row.

    Shingles are distinct sequences of ``ngram_size`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is one shingle. Two documents match if the Jaccard similarity of
    their shingle sets is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component. There are no false negatives; shingles are compared by 64-bit hash.
    A task searches about ``2 * shard_weight`` shingles at a time.

    Null or blank texts have no shingles and never match. Rows with a null id never match either
    and get a null component. Rows that share an id form one node with the matches of all their
    texts. Other input columns are dropped.
    """
    min_similarity = _similarity(ngram_size, threshold)
    rows, sets = prefilter_sets(docs, ngram_size, min_similarity)
    candidates = materialize(_get_candidate_sets(docs, sets, ngram_size))
    members = _assign_blocks(candidates, min_similarity, shard_weight)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _group_tiles_with_shingles(tiles, candidates).applyInArrow(
            lambda tile: find_connecting_links(tile, min_similarity), "a long, b long"
        )

    roots = find_component_roots(find_edges(_assign_shards(members)))
    residual_tiles, n_residual_rows = materialize_with_count(
        _build_residual_tiles(members, roots, shard_weight)
    )
    doc_sets = HotKeys.of(rows, "digest").join(rows, sets)
    edges = doc_sets.selectExpr("doc_id AS a", "first_id AS b").union(roots)
    if n_residual_rows:
        edges = edges.union(materialize(find_edges(residual_tiles)))

    with_roots = rows.join(
        find_component_roots(edges).toDF("doc_id", "root"), "doc_id", "left"
    )
    return with_roots.selectExpr(
        "doc_id", "size AS n_shingles", "nvl(root, doc_id) AS component_id"
    )


def jaccard_pairs(
    docs: DataFrame,
    ngram_size: int = 5,
    threshold: float = 0.75,
    shard_weight: int = 500_000,
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs underlying ``jaccard_components`` as two DataFrames.

    The first, ``doc_id, first_id``, maps each row to the smallest id with the same shingle set
    (null if the row has no id or no shingles). The second, ``doc_id, other_id, jaccard``, lists
    all matching pairs of those representatives. Exact duplicates are not expanded into pairs, but
    n near duplicates produce n(n - 1)/2 pairs.
    """
    min_similarity = _similarity(ngram_size, threshold)
    rows, sets = prefilter_sets(docs, ngram_size, min_similarity)
    candidates = materialize(_get_candidate_sets(docs, sets, ngram_size))
    members = _assign_blocks(candidates, min_similarity, shard_weight).selectExpr(
        "*", "doc_id AS label"
    )
    pairs = _group_tiles_with_shingles(
        _cross_join_shards(members, members, shard_weight), candidates
    ).applyInArrow(
        lambda tile: find_similar_pairs(tile, min_similarity),
        from_arrow_schema(PAIR_SCHEMA),
    )
    first_id = F.when(F.col("doc_id").isNotNull(), F.col("first_id")).alias("first_id")
    doc_sets = HotKeys.of(rows, "digest").join(rows, sets, "left")
    return doc_sets.select("doc_id", first_id), pairs.distinct()


def drop_near_duplicates(
    docs: DataFrame, ngram_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row per component of ``jaccard_components``, preserving all input columns.

    The row with the smallest id is kept, with ties broken by smallest text. Rows with a null id
    are always kept.
    """
    components = jaccard_components(docs, ngram_size, threshold).where(
        "doc_id IS NOT NULL"
    )
    id_counts = components.groupBy("doc_id", "component_id").count()
    duplicate_ids = materialize(id_counts.where("doc_id != component_id OR count > 1"))
    unique_docs = docs.join(
        materialize_for_join(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    repeated_root_ids = materialize_for_join(
        duplicate_ids.where("doc_id = component_id").select("doc_id")
    )
    by_root = docs.join(repeated_root_ids, "doc_id", "semi").groupBy("doc_id")
    deduplicated = by_root.agg(
        F.min_by(F.struct("*"), sanitize_text("text")).alias("row")
    )
    return (
        docs.limit(0).unionByName(unique_docs).unionByName(deduplicated.select("row.*"))
    )


def _similarity(ngram_size: int, threshold: float) -> Fraction:
    """Validate the arguments and return the threshold as a fraction for exact comparisons."""
    if not 0 < threshold <= 1 or ngram_size < 1:
        raise ValueError("The threshold must lie in (0, 1] and the width be at least 1")
    return Fraction(threshold).limit_denominator(10_000)


def _get_candidate_sets(docs: DataFrame, sets: DataFrame, ngram_size: int) -> DataFrame:
    """Compute ``doc_id, size, shingles, set_id`` for each candidate set from its first document."""

    def shingle_batch(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, ngram_size)
        return [
            list(map(digest_of, shingle_sets)),
            list(map(len, shingle_sets)),
            as_lists(*concat_runs(shingle_sets)),
        ]

    candidate_keys = materialize_for_join(
        sets.where("is_suspect").selectExpr("first_id AS doc_id", "digest")
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        candidate_keys, "doc_id", "semi"
    )
    texts = texts.distinct()
    added_schema = "digest binary, size long, shingles array<long>"
    shingled = add_computed_columns(
        texts, sanitize_text("text"), added_schema, shingle_batch, drop=["text"]
    )
    candidates = shingled.join(candidate_keys, ["doc_id", "digest"], "semi").drop(
        "digest"
    )
    return candidates.withColumn("set_id", F.monotonically_increasing_id())


def _assign_blocks(
    candidates: DataFrame, min_similarity: Fraction, shard_weight: int
) -> DataFrame:
    """Return ``block, set_id, doc_id, size``, plus each block's ``n_shards`` and smallest set, ``hub``.

    A shingle's block is the smallest id of any set containing it. With shingles ordered from rare
    to common, the overlap of two sets is bounded by either set's suffix length (``reach``) from
    their first shared shingle. Prefix filtering therefore assigns a set only to blocks where that
    bound can still meet the threshold.
    A block is dropped if all its members share the same lowest block (``home``) elsewhere. It is
    sharded if its weight exceeds ``shard_weight`` or the average weight per shuffle partition.
    """
    postings = candidates.select(
        "set_id", "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"),
        F.min("set_id").alias("block"),
        F.min("size").alias("least"),
    )
    with materialized(shingle_stats.where("length > 1")) as shared_shingles:
        set_blocks = HotKeys(shared_shingles.select("shingle", "length")).join(
            postings, shared_shingles
        )
        set_blocks = set_blocks.groupBy("set_id", "doc_id", "size", "length", "block")
        set_blocks = set_blocks.agg(
            F.count("*").alias("n"), F.min("least").alias("least")
        )
        suffix_window = Window.partitionBy("set_id").orderBy(
            F.desc("length"), F.desc("block")
        )
        numerator, denominator = min_similarity.as_integer_ratio()
        prefix_blocks = (
            set_blocks.withColumn("reach", F.sum("n").over(suffix_window))
            .where(f"reach * {denominator} >= size * {numerator}")
            .where(f"reach * {denominator + numerator} >= (size + least) * {numerator}")
        )
        min_block = F.min("block").over(Window.partitionBy("set_id")).alias("home")
        members = prefix_blocks.select(
            "block", "set_id", "doc_id", "size", min_block
        ).distinct()
        members, total_weight = materialize_with_aggregate(members, _total_weight())

    partition_weight = (total_weight or 0) // get_shuffle_partitions(
        candidates.sparkSession
    )
    blocks = members.groupBy("block").agg(
        _n_shards(min(shard_weight, max(partition_weight, _MIN_SHARD_WEIGHT))).alias(
            "n_shards"
        ),
        F.min_by("set_id", "size").alias("hub"),
        F.expr(
            "count(*) > 1 AND (min(home) != max(home) OR min(home) = block) AS is_needed"
        ),
    )
    required_blocks = materialize_for_join(blocks.where("is_needed").drop("is_needed"))
    return HotKeys.of(members, "block").join(members, required_blocks)


def _assign_shards(members: DataFrame) -> DataFrame:
    """Hash each set to up to two shards of its block so per-shard components overlap and merge.

    The smallest set (``hub``) is replicated to every shard, since it is the best match for sets
    that share only boilerplate.
    """
    hashed_shards = F.array_distinct(
        F.array(_shard_id("n_shards", 0), _shard_id("n_shards", 1))
    )
    shards = F.when(
        F.col("set_id") == F.col("hub"), _all_shard_ids("n_shards")
    ).otherwise(hashed_shards)
    return members.withColumn("shard", F.explode(shards)).selectExpr(
        "xxhash64(block) div 2 + shard AS tile",
        "set_id",
        "doc_id AS label",
        "true AS is_indexed",
        "true AS is_probe",
    )


def _build_residual_tiles(
    members: DataFrame, roots: DataFrame, shard_weight: int
) -> DataFrame:
    """Pair the shards of each large block with the shards of its residual sets.

    Residual sets are those outside the block's largest component. Any remaining edge between two
    components has a residual set as an endpoint.
    """
    large_blocks = members.where("n_shards > 1").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    large_blocks = materialize(
        large_blocks.withColumn("label", F.coalesce("root", "doc_id"))
    )
    largest_components = large_blocks.groupBy("block", "label").count().groupBy("block")
    largest_components = materialize_for_join(
        largest_components.agg(F.max_by("label", "count").alias("largest"))
    )
    return _cross_join_shards(
        large_blocks,
        large_blocks.join(largest_components, "block").where("label != largest"),
        shard_weight,
    )


def _cross_join_shards(
    members: DataFrame, probes: DataFrame, shard_weight: int
) -> DataFrame:
    """Build a tile for every (member shard, probe shard) pair within each block."""
    shard_counts = materialize_for_join(
        probes.groupBy("block").agg(_n_shards(shard_weight).alias("n_parts"))
    )

    def assign_tiles(
        rows: DataFrame, member_shard: Column, probe_shard: Column, is_probe: bool
    ) -> DataFrame:
        sharded = (
            rows.join(shard_counts, "block")
            .withColumn("shard", member_shard)
            .withColumn("part", probe_shard)
        )
        return sharded.selectExpr(
            "xxhash64(block) div 2 + shard * n_parts + part AS tile",
            "set_id",
            "label",
            f"{not is_probe} AS is_indexed",
            f"{is_probe} AS is_probe",
        )

    indexed = assign_tiles(
        members, _shard_id("n_shards", 2), F.explode(_all_shard_ids("n_parts")), False
    )
    return indexed.union(
        assign_tiles(
            probes, F.explode(_all_shard_ids("n_shards")), _shard_id("n_parts", 3), True
        )
    )


def _total_weight() -> Column:
    return F.sum(F.col("size") + _SET_WEIGHT)


def _n_shards(shard_weight: int) -> Column:
    return F.least(F.ceil(_total_weight() / shard_weight), F.count("*"))


def _shard_id(count_col: str, salt: int) -> Column:
    return F.pmod(F.xxhash64("set_id", F.lit(salt)), F.col(count_col))


def _all_shard_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _group_tiles_with_shingles(tiles: DataFrame, candidates: DataFrame) -> GroupedData:
    """Join in each set's shingles and group by tile, partitioning a block's tiles round-robin."""
    with_shingles = tiles.join(
        candidates.select("set_id", "size", "shingles"), "set_id"
    )
    n_partitions = get_shuffle_partitions(tiles.sparkSession)
    with_partition_id = with_shingles.withColumn(
        "task", F.pmod("tile", F.lit(n_partitions)).cast("int")
    )
    return with_partition_id.repartitionById(n_partitions, "task").groupBy(
        "task", "tile"
    )

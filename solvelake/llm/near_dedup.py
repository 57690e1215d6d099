"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Exact duplicates are first collapsed into one node. Each LSH bucket is then split into blocks of
bounded size, and a task compares the sketches of one pair of blocks (a tile) at a time, in two passes:

1. For a few bands, each small block is compared with its bucket's first block, and each node keeps only
   its two best matches. This takes linear work and connects even very large near-duplicate clusters.
2. In every bucket that still spans several components, nodes outside the largest component are compared
   with all others, unless they provably have no match there. No candidate that affects the result is skipped.

Only pairs that pass the sketch filter are materialised as rows or joined to their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from solvelake.llm import corpus
from solvelake.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    chunk_slices,
    ranges,
    run_start_mask,
)
from solvelake.llm.odd_sketch import SimilarityConfig
from solvelake.operators.graphs import connected_components
from solvelake.operators.joins import lookup
from solvelake.runtime import ScratchSpace, stage

_FIRST_PASS_BANDS = 8
# The first pass shuffles two rows per node regardless of block size, so larger blocks would only add comparisons.
_FIRST_PASS_BLOCK_SIZE = 32
_PAIRS_PER_CHUNK = 1 << 15
_PAIR_SCHEMA = "node long, partner long, estimate double"


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig | None = None, block_size: int = 256
) -> DataFrame:
    """Group documents into connected components of near duplicates, as defined by `similarity`.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the minimum id in the
    component), `kept` (whether `doc_id` is that id) and `row_key`. A text with no words matches nothing,
    not even its exact duplicates. Duplicate rows get identical results. A null id is kept only if its
    group has no other id. `block_size` caps the mean number of nodes per block and does not affect results.
    """
    similarity = similarity or SimilarityConfig()
    signature = corpus.make_text_udf(
        similarity.signature, "n_shingles long, buckets array<long>"
    )(corpus.text_bytes())
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        signatures = docs.select(
            corpus.row_key(), corpus.text_digest(), signature.alias("signature")
        )
        signatures = scratch.stage(
            signatures.select("row_key.doc_id", "row_key", "digest", "signature.*"),
            "signed",
        )
        nodes = signatures.filter(col("n_shingles") > 0).groupBy("digest", "n_shingles")
        nodes = nodes.agg(
            F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
        )
        nodes = scratch.stage(
            nodes.withColumn("node", monotonically_increasing_id()), "nodes"
        )

        components = nodes.join(
            _find_duplicate_components(docs, nodes, similarity, block_size, scratch),
            "node",
            "left",
        )
        components = components.select(
            "digest", "doc_id", coalesce("component", "node").alias("component")
        )
        min_doc_ids = components.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        labelled = lookup(
            signatures,
            lookup(components.drop("doc_id"), min_doc_ids, ["component"]),
            ["digest"],
        )
        component_id = coalesce("component_id", "doc_id")
        is_kept = col("doc_id").eqNullSafe(component_id)
        columns = (
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
            "row_key",
        )
        return stage(labelled.select(*columns), "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the document with the minimum id in each group, with all its columns and without duplicate rows."""
    return corpus.select_one_per_key(
        docs, near_duplicate_groups(docs, similarity).filter("kept")
    )


def _find_duplicate_components(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `component` of every `node` that has a near duplicate."""
    bucket_entries = nodes.select("node", posexplode("buckets").alias("band", "bucket"))
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members = scratch.stage(
        lookup(bucket_entries, shared_buckets, ["bucket"], "inner"), "members"
    )
    candidates = scratch.stage(
        _with_texts(nodes.join(members, "node", "left_semi"), docs, similarity),
        "candidates",
    )
    sketches = candidates.drop("text")

    blocks = _assign_first_pass_blocks(
        members.filter(col("band") < _FIRST_PASS_BANDS),
        min(block_size, _FIRST_PASS_BLOCK_SIZE),
    )
    first_pass_pairs = _find_candidate_pairs(
        blocks.join(sketches, "node"), similarity, best_only=True
    )
    best_pairs = first_pass_pairs.groupBy("node", col("partner") < col("node"))
    best_pairs = best_pairs.agg(
        F.max(struct("estimate", "partner"))["partner"].alias("partner")
    )
    components = connected_components(_verify_pairs(best_pairs, candidates, similarity))

    members = _prune_unmatchable_nodes(members, candidates, similarity, block_size)
    blocks = _assign_second_pass_blocks(members, components, block_size, scratch)
    second_pass_pairs = _find_candidate_pairs(
        blocks.join(sketches, "node"), similarity, best_only=False
    )
    return connected_components(
        _verify_pairs(second_pass_pairs, candidates, similarity).union(components)
    )


def _with_texts(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each node to its `text` and compute its `sketch`."""
    texts = docs.select(
        corpus.text_digest(), corpus.text_bytes().alias("text")
    ).dropDuplicates(["digest"])
    sketch = corpus.make_text_udf(similarity.sketch, "binary")("text")
    return texts.join(nodes, "digest").select(
        "node", "n_shingles", "buckets", "text", sketch.alias("sketch")
    )


def _assign_first_pass_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each bucket into blocks. Only the first is open, i.e. compared with every block."""
    n_blocks = ceil(col("size") / block_size)
    return members.withColumns(
        {
            "component": col("node"),
            "block": _hash_to_block(n_blocks),
            "open_blocks": lit(1).cast("long"),
            "blocks": n_blocks,
        }
    )


def _prune_unmatchable_nodes(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Remove nodes from oversized buckets if they have too many unique shingles to match any node there.

    A typical case is pages that fill the same template with different words.
    """
    oversized = members.filter(col("size") > block_size)
    if oversized.isEmpty():
        return members
    hashes = corpus.make_text_udf(
        lambda text: similarity.hashes(text).view(np.int64), "array<long>"
    )("text")
    shingles = candidates.join(oversized, "node", "left_semi").select(
        "node", "n_shingles", explode_outer(hashes)
    )
    node_aggs = (F.min(name).alias(name) for name in ("node", "n_shingles"))
    shingle_counts = shingles.groupBy("col").agg(count("*").alias("owners"), *node_aggs)
    unique_counts = (
        shingle_counts.filter(col("owners") == 1).groupBy("node", "n_shingles").count()
    )
    unmatchable = unique_counts.filter(
        100 * col("count") > (100 - similarity.percent) * col("n_shingles")
    )
    return members.filter(col("size") <= block_size).unionByName(
        oversized.join(unmatchable, "node", "left_anti")
    )


def _assign_second_pass_blocks(
    members: DataFrame, components: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-partition each multi-component bucket: its largest component into closed blocks, the rest into open ones."""
    members = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members = scratch.stage(
        members.select("bucket", "node", "component"), "labelled-members"
    )
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = component_sizes.agg(
        F.sum("count").alias("size"),
        F.max(struct("count", "component")).alias("largest"),
    )
    multi_component_buckets = buckets.filter(col("largest.count") < col("size"))
    n_closed_blocks = ceil(col("largest.count") / block_size)
    n_open_blocks = ceil((col("size") - col("largest.count")) / block_size)
    is_closed = col("component") == col("largest.component")
    block = when(is_closed, n_open_blocks + _hash_to_block(n_closed_blocks)).otherwise(
        _hash_to_block(n_open_blocks)
    )
    return lookup(members, multi_component_buckets, ["bucket"], "inner").withColumns(
        {
            "block": block,
            "open_blocks": n_open_blocks,
            "blocks": n_open_blocks + n_closed_blocks,
        }
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), n_blocks)


def _find_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig, best_only: bool
) -> DataFrame:
    """Compare each open block with every block in its bucket and return the pairs that pass the sketch filter."""
    n_tiles = when(col("block") < col("open_blocks"), col("blocks")).otherwise(
        col("open_blocks")
    )
    tiles = members.withColumn("met", explode(sequence(lit(0), n_tiles - 1))).groupBy(
        "bucket",
        least("block", "met").alias("low"),
        greatest("block", "met").alias("high"),
    )
    member = struct("block", "node", "component", "n_shingles", "sketch", "buckets")
    tiles = tiles.agg(collect_list(member).alias("members"))
    return tiles.mapInArrow(
        partial(_compare_tiles, similarity=similarity, best_only=best_only),
        _PAIR_SCHEMA,
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, best_only: bool
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        members, tile_idx = (
            tiles["members"].flatten(),
            tiles["members"].value_parent_indices().to_numpy(),
        )
        block, node, component, n_shingles = (
            members.field(index).to_numpy() for index in range(4)
        )
        sketches = (
            flatten_bytes(members.field("sketch"))[0]
            .view(np.uint64)
            .reshape(len(members), -1)
        )
        buckets = (
            members.field("buckets").flatten().to_numpy().reshape(len(members), -1)
        )
        band = (buckets == tiles["bucket"].to_numpy()[tile_idx, None]).argmax(axis=1)
        low_idx = np.flatnonzero(block == tiles["low"].to_numpy()[tile_idx])
        high_idx = np.flatnonzero(block == tiles["high"].to_numpy()[tile_idx])
        high_counts = np.bincount(tile_idx[high_idx], minlength=len(tiles))
        starts = lengths_to_offsets(high_counts)[tile_idx[low_idx]]
        counts = high_counts[tile_idx[low_idx]]
        for chunk in chunk_slices(lengths_to_offsets(counts), _PAIRS_PER_CHUNK):
            left = np.repeat(low_idx[chunk], counts[chunk])
            right = high_idx[ranges(starts[chunk], counts[chunk])]
            should_compare = (component[left] != component[right]) & (
                (block[left] != block[right]) | (left < right)
            )
            left = left[should_compare]
            right = right[should_compare]
            hamming_distance = np.bitwise_count(sketches[left] ^ sketches[right]).sum(
                axis=1
            )
            estimate, passes = similarity.estimate(
                hamming_distance, n_shingles[left], n_shingles[right]
            )
            if not best_only:
                # A pair is compared in every band it shares, so emit it only from the first to avoid duplicates.
                passes[passes] = (
                    buckets[left[passes]] == buckets[right[passes]]
                ).argmax(axis=1) == band[left[passes]]
            pairs = node[left[passes]], node[right[passes]], estimate[passes]
            yield pa.record_batch(
                list(_select_best_partners(*pairs) if best_only else pairs),
                names=["node", "partner", "estimate"],
            )


def _select_best_partners(
    left: np.ndarray, right: np.ndarray, estimate: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best match among lower node ids and its best match among higher ones."""
    node = np.append(left, right)
    partner = np.append(right, left)
    estimate = np.tile(estimate, 2)
    order = np.lexsort((-partner, -estimate, partner < node, node))
    best = order[run_start_mask(node[order], (partner < node)[order])]
    return node[best], partner[best], estimate[best]


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the threshold.

    The `partner` key can be heavily skewed. It is joined last, when each pair already carries one
    text, so that adaptive query execution sees the true partition sizes.
    """
    undirected_pairs = pairs.groupBy(
        least("node", "partner"), greatest("node", "partner")
    )
    pairs = undirected_pairs.agg(
        F.max("node").alias("node"), F.min("partner").alias("partner")
    )
    texts = candidates.select("node", "text")
    pairs = lookup(pairs, texts, ["node"], "inner")
    pairs = lookup(pairs, texts.toDF("partner", "partner_text"), ["partner"], "inner")
    is_near_duplicate = corpus.make_text_udf(similarity.confirms, "boolean")
    return pairs.filter(is_near_duplicate("text", "partner_text")).select(
        "node", "partner"
    )

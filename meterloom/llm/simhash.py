"""Near-duplicate detection with SimHash: 64-bit fingerprints match if their Hamming distance is small.

Distinct fingerprints are packed into *tiles* by population count (popcount), and tiles are compared exactly using
XOR and bit counts. Fingerprints whose popcounts differ by more than the maximum distance cannot match, so those
tile pairs are pruned.

To avoid quadratic time, fingerprints are first blocked into *groups* of bounded expected size. Several bit masks are
used, so that any two fingerprints within the maximum distance share at least one group. No match is missed, and
each task emits only enough edges to preserve connectivity.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from meterloom.llm.tables import document_key, key_documents, null_to_empty
from meterloom.operators.components import connected_components, find_component_roots
from meterloom.operators.lineage import stage
from meterloom.operators.ordering import top_n_per_group

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
GROUP_SIZE = 32_768
TILE_SIZE = 4_096

_BITS = 64
_HASH_SEED = 42
# Number of tile rows compared per batch, chosen so that their distances fit in the CPU cache.
_ROWS_PER_BATCH = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its ASCII-lowercased word shingles.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), "little")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's document key as ``doc`` and its ``fingerprint`` as a signed 64-bit integer."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = np.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], np.uint64
        )
        return pa.array(fingerprints.view(np.int64))

    fingerprint_col = arrow_udf(fingerprint_batch, "bigint")(
        null_to_empty("text").cast("binary")
    )
    return docs.select(
        document_key().alias("doc"), fingerprint_col.alias("fingerprint")
    )


def build_blocking_masks(min_bits: int, max_distance: int) -> list[int]:
    """Build masks of at least ``min_bits`` bits such that any ``max_distance`` bits are all outside some mask.

    Among ``max_distance + k`` disjoint bit blocks, at least ``k`` contain no differing bit, so the masks are all
    combinations of ``k`` blocks.
    """
    min_bits = min(min_bits, _BITS - max_distance)
    k = next(k for k in count() if k * (_BITS // max(max_distance + k, 1)) >= min_bits)
    width = math.ceil(min_bits / max(k, 1))
    blocks = [((1 << width) - 1) << (i * width) for i in range(max_distance + k)]
    return [sum(subset) for subset in combinations(blocks, k)]


def _build_tiles(
    distinct_df: DataFrame, max_distance: int, group_size: int, tile_size: int
) -> DataFrame:
    """Collect fingerprints into tiles of ``members``, keyed by ``group``, popcount (``ones``) and hash bucket (``piece``)."""
    min_bits = (max(distinct_df.count() - 1, 0) // group_size).bit_length()
    masks = (
        np.array(build_blocking_masks(min_bits, max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    blocked_df = distinct_df.select(
        "fingerprint", explode(lit(masks).cast("array<bigint>")).alias("mask")
    ).selectExpr(
        "fingerprint",
        "xxhash64(mask, fingerprint & mask) AS group",
        "bit_count(fingerprint) AS ones",
    )
    tile_counts = stage(
        blocked_df.groupBy("group", "ones").agg(
            ceil(F.count("*") / tile_size).alias("pieces")
        )
    )
    bucketed_df = blocked_df.join(tile_counts, ["group", "ones"]).withColumn(
        "piece", pmod(xxhash64("fingerprint"), "pieces")
    )
    return stage(
        bucketed_df.groupBy("group", "ones", "piece").agg(
            collect_list("fingerprint").alias("members")
        )
    )


def _build_tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Pair each tile with itself, and once with each other tile in its group with a popcount within ``max_distance``."""
    tile_key = ["group", "ones", "piece"]
    left_keys = tiles.select(
        *tile_key,
        explode(sequence("ones", col("ones") + max_distance)).alias("other_ones"),
    )
    right_tiles = tiles.toDF("group", "other_ones", "other_piece", "others")
    pairs = left_keys.join(right_tiles.drop("others"), ["group", "other_ones"])
    pairs = pairs.filter("ones < other_ones OR piece <= other_piece")
    return (
        pairs.join(tiles, tile_key)
        .join(right_tiles, ["group", "other_ones", "other_piece"])
        .select("members", "others")
    )


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles and return edges that connect all matching pairs, with at most one edge per fingerprint."""
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    for start in range(0, len(left), _ROWS_PER_BATCH):
        is_match = (
            np.bitwise_count(left[start : start + _ROWS_PER_BATCH, None] ^ right)
            <= max_distance
        )
        if is_match.any():
            row, column = np.divmod(np.flatnonzero(is_match), len(right))
            roots = find_component_roots(
                roots[start + row], roots[len(left) + column], len(nodes)
            )[roots]
    has_edge = nodes != nodes[roots]
    return nodes[has_edge], nodes[roots][has_edge]


def _compute_edges(tile_pairs: DataFrame, max_distance: int) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["members"], batch["others"]):
                src, dst = find_spanning_edges(
                    *(tile.values.to_numpy().view(np.uint64) for tile in pair),
                    max_distance,
                )
                if len(src):
                    yield pa.record_batch(
                        {"a": src.view(np.int64), "b": dst.view(np.int64)}
                    )

    # Comparison is far more expensive than the input size suggests, so repartition the pairs evenly.
    num_partitions = int(
        tile_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return tile_pairs.repartition(num_partitions).mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    group_size: int = GROUP_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``first``, the smallest ``doc`` in the connected component, to each (``doc``, ``fingerprint``) row.

    Fingerprints are deduplicated before comparison. ``group_size`` and ``tile_size`` only affect performance.
    """
    fingerprints = stage(fingerprints)
    distinct_df = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    tile_pairs = _build_tile_pairs(
        _build_tiles(distinct_df, max_distance, group_size, tile_size), max_distance
    )
    components = connected_components(_compute_edges(tile_pairs, max_distance)).toDF(
        "fingerprint", "leader"
    )
    labelled_df = distinct_df.join(components, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "fingerprint")
    )
    # Stage every join input so that adaptive query execution can split the skewed partitions of very large clusters.
    representatives = stage(
        labelled_df.groupBy("leader").agg(F.min("first").alias("first"))
    )
    clusters = stage(
        labelled_df.drop("first").join(representatives, "leader").drop("leader")
    )
    return fingerprints.join(clusters, "fingerprint")


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's smallest id, nulls first).

    Null texts and texts with no words have fingerprint 0, which is matched like any other value.
    """
    clustered_df = cluster_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance
    )
    return clustered_df.select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster. Identical rows are also deduplicated."""
    representatives = (
        cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)
        .filter("doc = first")
        .select("doc")
    )
    deduped_df = top_n_per_group(key_documents(docs), ["doc"], ["doc"])
    return deduped_df.join(representatives.distinct(), "doc").select("row.*")

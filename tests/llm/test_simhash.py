"""Tests for SimHash near-duplicate detection against a brute-force reference."""

from itertools import combinations

import pytest
import xxhash

from meterloom.llm import jobs, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints):
    cluster_ids = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4 and cluster_ids[
            a
        ] != cluster_ids[b]:
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_near_duplicate_report_matches_brute_force(spark, corpus_dir, rng):
    originals = [
        generate_text(rng, num_words) for num_words in (2, 4, 5, 300, 900, 20_000)
    ]
    texts = EDGE_CASE_TEXTS + [
        f"{text} {suffix}"
        for text in originals
        for suffix in ("", "END", "end", "a b c")
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    actual = sorted(
        jobs.near_duplicates(
            spark, corpus_dir(documents=list(enumerate(texts)))
        ).collect()
    )
    assert actual == [
        (n, f"{fingerprints[n]:016x}", cluster_id)
        for n, cluster_id in enumerate(reference_clusters(fingerprints))
    ]


@pytest.mark.parametrize(("group_size", "tile_size"), [(10_000, 40), (30, 7)])
def test_clustering_finds_all_matches_across_groups_and_tiles(
    spark, rng, as_if_large, group_size, tile_size
):
    fingerprints = [0, 15, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(rng, rng.choice(fingerprints), rng.choice([0, 3, 4, 4, 5]))
        )
    for _ in range(60):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 4))
    fingerprints += [flip_random_bits(rng, fingerprints[9], 2) for _ in range(250)]
    rng.shuffle(fingerprints)
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
    ]
    clustered = simhash.cluster_fingerprints(
        spark.createDataFrame(signed_rows, "doc long, fingerprint long"),
        4,
        group_size,
        tile_size,
    )
    assert [
        row.first for row in clustered.orderBy("doc").collect()
    ] == reference_clusters(fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 4])
@pytest.mark.parametrize("bits", [0, 1, 12, 13, 25])
def test_at_least_one_blocking_mask_excludes_all_differing_bits(rng, bits, radius):
    masks = simhash.build_blocking_masks(bits, radius)
    assert all(mask.bit_count() >= bits and mask < 2**64 for mask in masks)
    for difference in (flip_random_bits(rng, 0, radius) for _ in range(2_000)):
        assert any(not difference & mask for mask in masks)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (3, "same text"),
        (2, "Same  text"),
        (2, "Same  text"),
        (4, "alone"),
        (4, "apart"),
        (None, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[:2] for row in deduplicated.orderBy("doc_id", "text").collect()] == [
        rows[5],
        *rows[2:5],
    ]

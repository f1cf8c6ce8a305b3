"""Tests for exact substring deduplication against a brute-force reference."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm import jobs
from meterloom.llm.arrays import flatten_bytes
from meterloom.llm.suffix_array import find_repeats
from meterloom.llm.suffix_dedup import (
    find_maximal_repeats,
    remove_repeats,
    strip_repeats,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force_dedup(texts, min_length):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        yield [match.span() for match in re.finditer(b"x+", mask)], bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab\0", min_size=3, max_size=14), min_size=1, max_size=5))
def test_find_repeats_returns_exactly_the_maximal_repeats(texts):
    data, bounds = flatten_bytes(pa.array(texts))
    occurrences_by_substring = defaultdict(list)
    for index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                occurrences_by_substring[text[start:end]].append(
                    (
                        bounds[index] + start,
                        text[:start][-1:] or index,
                        text[end:][:1] or index,
                    )
                )
    expected = [
        (start, len(substring), occurrences[0][0])
        for substring, occurrences in occurrences_by_substring.items()
        if len({left for _, left, _ in occurrences}) > 1
        and len({right for *_, right in occurrences}) > 1
        for start, *_ in occurrences
    ]
    actual = find_repeats(data, bounds, np.zeros(len(texts), bool), 3)
    assert sorted(zip(actual.start, actual.length, actual.earliest)) == sorted(expected)


@pytest.mark.parametrize(
    ("min_length", "fragments_per_anchor"), [(100, 2), (9, 3), (9, 10_000)]
)
def test_remove_repeats_matches_brute_force(
    spark, rng, as_if_large, min_length, fragments_per_anchor
):
    passages = [generate_text(rng, words) for words in (3, 8, 17, 25, 80)] + [
        "ab" * 150,
        "-" * 333,
        "é" * 70,
    ]

    def random_segment():
        return (
            rng.choice(passages)[rng.choice([0, 0, 5, 30]) :]
            if rng.random() < 0.6
            else generate_text(rng, rng.randint(1, 30))
        )

    texts = [
        " ".join(random_segment() for _ in range(rng.randint(1, 6))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    texts += rng.choices(texts, k=30) + [texts[0]] * 80
    rng.shuffle(texts)
    result_df = remove_repeats(
        documents(spark, texts), min_length, fragments_per_anchor
    ).orderBy("doc_id")
    assert result_df.select("removed", "kept").collect() == list(
        brute_force_dedup(texts, min_length)
    )


def test_repeated_passages_report_handles_boundary_cases(spark, corpus_dir, rng):
    passage = generate_text(rng, 40).encode("ascii", "replace")[:100].decode()
    long_text = generate_text(rng, 60_000)
    # "é" and "©" share their last UTF-8 byte, so the sixth text is split mid-character.
    texts = [
        "é" + passage,
        passage,
        passage[:99],
        passage[:50],
        passage[50:],
        "©" + passage,
    ]
    texts += ["a" * 101, long_text * 2, None]
    expected = []
    for doc_id, (spans, kept_bytes) in enumerate(brute_force_dedup(texts, 100)):
        size = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert [row[2] for row in expected[:7]] == [0, 100, 0, 0, 0, 101, 100]
    assert (
        sorted(
            jobs.repeated_passages(
                spark, corpus_dir(documents=list(enumerate(texts)))
            ).collect()
        )
        == expected
    )


def test_repeat_group_lists_all_occurrences(spark):
    texts = ["1-passage+1", "22_passage*2", "passage", "passage", "unrelated"]
    assert sorted(
        find_maximal_repeats(documents(spark, texts), min_length=7).collect()
    ) == [(0, 2, 7, doc_id, start) for doc_id, start in enumerate([2, 3, 0, 0])]


@pytest.mark.parametrize("fragments_per_anchor", [2, 10_000])
def test_long_passage_forms_one_group_and_all_groups_are_complete(
    spark, rng, fragments_per_anchor
):
    passage = generate_text(rng, 400)
    quoted = generate_text(rng, 200)
    texts = [
        f"1{passage}2",
        f"33{passage}4{passage}",
        passage,
        quoted,
        f"5{quoted}",
        f"6{quoted[300:600]}7",
    ]
    data = [text.encode() for text in texts]
    groups = defaultdict(list)
    for *group, doc_id, start in find_maximal_repeats(
        documents(spark, texts), 100, fragments_per_anchor
    ).collect():
        groups[tuple(group)].append((doc_id, start))
    assert [group for group in groups if group[0] < 3] == [
        (0, 1, len(passage.encode()))
    ]
    assert (3, len(quoted[:300].encode()), len(quoted[300:600].encode())) in groups
    for (doc_id, start, length), occurrences in groups.items():
        pattern = re.escape(data[doc_id][start : start + length])
        assert sorted(occurrences) == [
            (n, m.start())
            for n, text in enumerate(data)
            for m in re.finditer(pattern, text)
        ]


def test_strip_repeats_leaves_no_partial_utf8_characters(spark):
    # In UTF-8, "é" and "©" share their last byte, and the two emoji share their first three bytes.
    texts = [
        "é passage 😀",
        "ñ© passage 😁ñ",
        "é passage 😀",
        "\N{REPLACEMENT CHARACTER}",
        "",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    stripped = sorted(strip_repeats(docs, min_length=8).collect())
    assert [row.text for row in stripped] == [texts[0], "ññ", "", *texts[3:]]
    assert [row[2:] for row in stripped] == [row[2:] for row in docs.collect()]


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "first text"),
        (1, "first text"),
        (2, "other words"),
        (2, "other words"),
    ]
    result_df = remove_repeats(
        with_conflicting_columns(table(spark, "documents", rows)), min_length=6
    ).orderBy("doc_id")
    assert result_df.select("kept", "content", "row").collect() == [
        (kept_bytes, "content", "row")
        for kept_bytes in (b"first text", b"", b"other words", b"other words")
    ]

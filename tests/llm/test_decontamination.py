"""Tests for benchmark decontamination against brute-force alignment. Quotes are deliberately corrupted."""

import numpy as np
import pytest

from meterloom.llm import jobs, qgram_filter
from meterloom.llm.decontamination import (
    QuoteRule,
    contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def fewest_edits(passage, text):
    text_codes = np.array([ord(char) for char in text])
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_codes != ord(char)))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def min_substring_edit_distance(item, text, min_length):
    """Return the minimum edit distance between a substring of ``item`` and any substring of ``text``.

    The item substring must have at least ``min_length`` characters and an edit rate of at most 10%.
    Return None if no substring qualifies.
    """
    item_codes, text_codes = (
        np.array([ord(char) for char in chars]) for chars in (item, text)
    )
    columns = np.arange(len(text) + 1)
    rows = np.zeros((len(item) - min_length + 1, len(text) + 1), int)
    for length in range(1, len(item) + 1):
        rows = rows[: len(item) - length + 1]
        mismatches = text_codes != item_codes[length - 1 :][: len(rows), None]
        rows = np.hstack(
            [rows[:, :1] + 1, np.minimum(rows[:, 1:] + 1, rows[:, :-1] + mismatches)]
        )
        rows = np.minimum.accumulate(rows - columns, axis=1) + columns
        if length >= min_length and rows.min() <= length // 10:
            return rows.min()
    return None


def apply_random_edits(rng, text, num_edits):
    edit_types = rng.choice([["", "#", "##"], [""], ["##"]])
    positions = rng.choice(
        [rng.sample(range(len(text)), num_edits), range(7, len(text), 8)[:num_edits]]
    )
    for pos in sorted(positions, reverse=True):
        text = (
            text[:pos]
            + rng.choice(edit_types).replace("##", "#" + text[pos])
            + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 21, 300])
def test_qgram_filter_finds_all_matches_within_edit_budget(
    rng, monkeypatch, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    passages = [generate_text(rng, 40)[:length] for length in (8, 30, 40, 81, 120)] + [
        "ab" * 30
    ]
    index = qgram_filter.PassageIndex(passages, 0.1)
    texts = ["", passages[4][:60], passages[4][60:]]
    for passage, budget in list(zip(passages, index.budgets)) * 25:
        quote = apply_random_edits(
            rng, passage, max(budget + rng.choice([-2, 0, 0, 1]), 0)
        )
        texts.append(
            generate_text(rng, rng.choice([0, 3, 9]))
            + quote
            + generate_text(rng, rng.choice([0, 5]))
        )
    actual = {}
    for text, passage, edits, start, end in (
        match for arrays in index.search(texts) for match in zip(*arrays)
    ):
        assert fewest_edits(passages[passage], texts[text][start:end]) <= edits
        assert abs(end - start - len(passages[passage])) <= edits
        actual[text, passage] = min(edits, actual.get((text, passage), edits))
    distances = {
        (t, p): fewest_edits(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= index.budgets[pair[1]]
    }


def test_partial_quote_edit_distances_match_brute_force(spark, rng):
    item = generate_text(rng, 130)[:560].replace(" ", "-")
    texts = []
    for length in (72, 80, 81, 99, 120, 159, 200) * 12:
        start = rng.randrange(len(item) - length + 1)
        quote = apply_random_edits(
            rng,
            item[start : start + length],
            length // 10 + rng.choice([-3, 0, 0, 1, 4]),
        )
        texts.append(
            generate_text(rng, rng.choice([0, 3]))
            + quote
            + generate_text(rng, rng.choice([0, 3]))
        )
    report = sorted(
        contamination_report(
            documents(spark, texts), table(spark, "benchmark", [(1, item)])
        ).collect()
    )
    assert {row.contaminated for row in report} == {True, False}
    assert [row.fewest_edits for row in report] == [
        min_substring_edit_distance(item, text, 80) for text in texts
    ]


@pytest.mark.parametrize(
    ("length", "rule"), [(80, QuoteRule()), (150, QuoteRule()), (120, QuoteRule(120))]
)
def test_detects_quote_at_every_item_offset(spark, rng, length, rule):
    item = generate_text(rng, 130).replace(" ", "-")
    texts = [
        f"so [{item[start : start + length]}] it goes"
        for start in range(len(item) - length + 1)
    ]
    report = contamination_report(
        documents(spark, texts), table(spark, "benchmark", [(1, item)]), rule
    )
    assert [row[1:] for row in report.collect()] == [
        (True, [1], 0, [(4, 4 + length, 1)])
    ] * len(texts)


def test_detects_long_quote_with_all_edits_in_the_middle(spark, rng):
    item = generate_text(rng, 70).replace(" ", "-")
    texts = [item[30:84] + "#" * edits + item[84 + edits : 150] for edits in (12, 13)]
    decontaminated = drop_contaminated(
        documents(spark, texts), table(spark, "benchmark", [(1, item)])
    )
    assert [row.text for row in decontaminated.collect()] == texts[1:]


def test_detects_case_insensitive_partial_and_trailing_quotes(spark, corpus_dir, rng):
    item = generate_text(rng, 70)
    other = generate_text(rng, 14)
    benchmark = [(1, item), (2, other), (2, other), (3, None), (4, "one")]
    contaminated = {
        item.upper().replace(" ", " \n "): [1],
        f"{generate_text(rng, 20)} {item[95:285]} {generate_text(rng, 20)}": [1],
        f"{apply_random_edits(rng, item, 15)} {other}": [1, 2],
        f"{generate_text(rng, 200_000)} {other}": [2],
    }
    clean = [
        *EDGE_CASE_TEXTS,
        f"{item[:60]} {generate_text(rng, 50)}",
        *(generate_text(rng, 200) for _ in range(50)),
    ]
    data_dir = corpus_dir(
        documents=list(enumerate([*contaminated, *clean])), benchmark=benchmark
    )
    report = sorted(jobs.benchmark_contamination(spark, data_dir).collect())
    assert [row[1:3] for row in report] == [
        (True, ids) for ids in contaminated.values()
    ] + [(False, [])] * len(clean)


def test_quote_offsets_refer_to_original_text(spark, rng):
    item = generate_text(rng, 70)
    other = f"{generate_text(rng, 14)} gruß"
    reformatted = item.upper().replace(" ", " \r\n\xa0")
    prefix = " \t Straße  İ 😀 ﬁn\x1c\x85 "
    texts = [
        other,
        f"{prefix}{reformatted}{prefix}{other}\n",
        f"{item[:120]} {generate_text(rng, 40)} {item[-120:]}",
        prefix,
        None,
    ]
    report = contamination_report(
        documents(spark, texts), table(spark, "benchmark", [(1, item), (2, other)])
    )
    quotes = [
        [(n, texts[row.doc_id][start:end]) for start, end, n in row.quotes]
        for row in sorted(report.collect())
    ]
    # The end of the filler happens to match the item just before its last 120 characters, extending that quote to 123.
    assert texts[2].endswith(item[-123:]) and not texts[2].endswith(item[-124:])
    assert quotes == [
        [(2, other)],
        [(1, reformatted), (2, other)],
        [(1, item[:120]), (1, item[-123:])],
        [],
        [],
    ]


@pytest.mark.parametrize("items", [0, 3])
def test_searches_every_benchmark_block(spark, rng, items):
    texts = [generate_text(rng, 12) for _ in range(5)]
    docs = with_conflicting_columns(
        table(spark, "documents", [(None, text) for text in texts * 2])
    )
    benchmark = table(spark, "benchmark", [(None, text) for text in texts[:items]])
    decontaminated = drop_contaminated(docs, benchmark, QuoteRule(passages_per_block=2))
    assert decontaminated.columns == docs.columns
    assert sorted(row.text for row in decontaminated.collect()) == sorted(
        texts[items:] * 2
    )

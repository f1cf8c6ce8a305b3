"""Detect documents that quote a benchmark, including partial, case-insensitive and fuzzy matches.

Texts are compared after case folding and collapsing whitespace. A quote may start and end anywhere
in a benchmark item. The search is implemented in ``qgram_filter``.

The benchmark is indexed in blocks of bounded size, and each block takes one pass over the documents. Texts are
never shuffled for the search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    isnotnull,
    sort_array,
    struct,
)

from meterloom.llm.arrays import to_code_points, pieces, decode_strings
from meterloom.llm.qgram_filter import PassageIndex, Q
from meterloom.llm.spans import merge_spans
from meterloom.llm.tables import (
    DOCUMENT_KEY_TYPE,
    document_key,
    key_documents,
    null_to_empty,
)
from meterloom.operators.lineage import stage
from meterloom.sources.store import create_empty_df

_MATCH_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, edits int, start bigint, end bigint, item_id bigint, passage string"
# Larger than the default chunk size, to amortise the fixed per-call cost of alignment.
_CHUNK_BYTES = 1 << 19


def normalise(text: str) -> str:
    """Case-fold text, and trim and collapse its whitespace for comparison."""
    return " ".join(text.casefold().split())


def _get_original_offsets(text: str) -> np.ndarray:
    """Map each character of the normalised text to its offset in the original text."""
    folded = text.casefold()
    offsets = np.arange(len(text))
    if len(folded) > len(text):
        offsets = np.repeat(offsets, [len(char.casefold()) for char in text])
    is_space = np.strings.isspace(to_code_points(folded).view("<U1"))
    return offsets[~(is_space & np.append(True, is_space[:-1]))]


def _map_to_original_spans(
    texts: list[str], text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict[str, np.ndarray]:
    """Map spans in the normalised texts back to offsets in the original texts."""
    bounds = np.stack([start, end - 1])
    for i in np.unique(text_idx):
        bounds[:, text_idx == i] = _get_original_offsets(texts[i])[
            bounds[:, text_idx == i]
        ]
    return {"start": bounds[0], "end": bounds[1] + 1}


@dataclass(frozen=True)
class QuoteRule:
    """Thresholds for matching benchmark quotes.

    A quote is at least ``passage_chars`` consecutive characters of an item, or all of a shorter item, with up to
    ``error_rate`` edits per character.
    Items shorter than ``min_chars``, including null and empty ones, are skipped because they would match by chance.
    ``passages_per_block`` limits the size of the index sent to the executors and never affects the result.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    min_chars: int = 30
    passages_per_block: int = 6_000

    def passages(self, item: str) -> list[str]:
        """Return an item's normalised passages, splitting long items with enough overlap that no quote is missed."""
        item = normalise(item)
        if len(item) < max(self.min_chars, Q):
            return []
        # If a quote is longer than the overlap, at least one of its halves also qualifies as a quote.
        size = 5 * self.passage_chars
        overlap = 2 * self.passage_chars
        return [
            item[start : start + size]
            for start in range(0, max(len(item) - overlap, 1), size - overlap)
        ]


def _with_truncation_flags(passages: list[str]) -> list[tuple[str, tuple[bool, bool]]]:
    """Pair each of an item's passages with flags for whether it is truncated at the start and at the end."""
    return [
        (passage, (i > 0, i < len(passages) - 1)) for i, passage in enumerate(passages)
    ]


def _search_block(texts: DataFrame, block: list[tuple], rule: QuoteRule) -> DataFrame:
    item_ids, passages, truncation_flags = zip(*block)
    lookup = pa.record_batch(
        {"item_id": pa.array(item_ids, pa.int64()), "passage": pa.array(passages)}
    )
    index = PassageIndex(
        list(passages), rule.error_rate, rule.passage_chars, truncation_flags
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, "text", _CHUNK_BYTES):
            raw_texts = decode_strings(chunk["text"])
            for text_idx, passage_idx, edits, start, end in index.search(
                [normalise(text) for text in raw_texts]
            ):
                matches = {
                    "doc": chunk["doc"].take(text_idx),
                    "edits": edits,
                } | _map_to_original_spans(raw_texts, text_idx, start, end)
                yield pa.record_batch(
                    matches
                    | {
                        name: lookup[name].take(passage_idx)
                        for name in lookup.column_names
                    }
                )

    return stage(texts.mapInArrow(search_batches, _MATCH_SCHEMA))


def find_quotes(
    docs: DataFrame, benchmark: DataFrame, rule: QuoteRule = QuoteRule()
) -> DataFrame:
    """Find benchmark quotes, returning the document key ``doc``, ``item_id`` and matched ``passage`` for each.

    ``edits`` is the edit distance. Quotes may overlap, and the closest match is always included.
    ``start`` and ``end`` are code point offsets into the original document text; ``end`` is exclusive.
    """
    texts = docs.select(document_key().alias("doc"), null_to_empty("text"))
    items = benchmark.select("item_id", null_to_empty("text")).toLocalIterator()
    passages = (
        (item_id, *passage)
        for item_id, text in items
        for passage in _with_truncation_flags(rule.passages(text))
    )
    matches = create_empty_df(docs.sparkSession, _MATCH_SCHEMA)
    while block := list(islice(passages, rule.passages_per_block)):
        matches = matches.union(_search_block(texts, block, rule))
    return matches.select(
        "doc", "item_id", "passage", "edits", "start", "end"
    ).distinct()


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: QuoteRule = QuoteRule()
) -> DataFrame:
    """Report ``doc_id``, a ``contaminated`` flag, the quoted ``item_ids`` and ``fewest_edits`` for every input row.

    ``quotes`` lists the ``start``, ``end`` and ``item_id`` of the matches from ``find_quotes``, with overlapping spans
    merged per item. Null and empty texts are never flagged, and nothing is flagged if the benchmark is empty.
    """
    quotes = merge_spans(
        find_quotes(docs, benchmark, rule).repartition("doc"),
        "doc",
        "item_id",
        edits=F.min("edits"),
    )
    quotes_by_doc = quotes.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
        sort_array(collect_list(struct("start", "end", "item_id"))).alias("quotes"),
    )
    joined = docs.select(document_key().alias("doc")).join(quotes_by_doc, "doc", "left")
    return joined.select(
        "doc.doc_id",
        isnotnull("fewest_edits").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "fewest_edits",
        coalesce("quotes", array()).alias("quotes"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: QuoteRule = QuoteRule()
) -> DataFrame:
    """Drop documents that quote any benchmark item."""
    contaminated_keys = stage(
        find_quotes(docs, benchmark, rule).select("doc").distinct()
    )
    return (
        key_documents(docs).join(contaminated_keys, "doc", "left_anti").select("row.*")
    )

"""Exact substring deduplication using a distributed suffix array.

A *window* is a substring of ``min_length`` bytes, and its *anchor* is its minimizer: the smallest hash of the shorter
n-grams within it. Identical windows have the same anchor, so the suffix array can be built independently per anchor:

1. Split texts into overlapping *fragments*, which are runs of consecutive windows with the same anchor.
2. Shuffle only the anchors at first. A fragment whose anchor occurs once cannot contain a repeat.
3. Fetch the bytes of the remaining fragments and deduplicate identical fragments.
4. Find the maximal repeats among each anchor's fragments with ``suffix_array``.
5. Join the occurrences back to every location of their fragment.

A very common phrase produces a skewed anchor with too many distinct fragments for one task. Those fragments go
through a second pass with the whole window as the anchor, where all fragments of an anchor share the same window.

Offsets are zero-based UTF-8 byte offsets. Matches never cross document boundaries. Occurrences are ordered by
``doc_id`` (nulls first), then by start offset within a document. Duplicate rows count as one document; different
texts with the same id are ordered by their hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterloom.llm.arrays import (
    expand_group_indices,
    flatten_bytes,
    hash_ngrams,
    pieces,
    find_run_starts,
)
from meterloom.llm.spans import merge_spans
from meterloom.llm.suffix_array import find_repeats
from meterloom.llm.tables import (
    DOCUMENT_KEY_TYPE,
    document_key,
    key_documents,
    null_to_empty,
)
from meterloom.operators.joins import join_lookup
from meterloom.operators.lineage import stage, stage_and_clean_up

MIN_LENGTH = 100
FRAGMENTS_PER_ANCHOR = 2_000

# Long enough that anchors rarely repeat by chance, and short enough that a fragment spans dozens of windows.
_ANCHOR_LENGTH_RATIO = 0.32


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_periodic_anchors(
    hashes: np.ndarray, anchors: np.ndarray, width: int
) -> np.ndarray:
    """Return anchors selected at two successive locations, as in periodic text where a fragment repeats internally."""
    if not len(anchors):
        return anchors
    sliding_max = ~_sliding_minimum(~np.pad(anchors, width - 1), width)
    minimizers = hashes[hashes == sliding_max]
    return minimizers[1:][minimizers[1:] == minimizers[:-1]]


def _align_batches_by_anchor(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same anchor are in the same batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_run_start = find_run_starts(combined["anchor"].to_numpy())[-1]
        if last_run_start:
            yield combined.slice(0, last_run_start)
        pending = [combined.slice(last_run_start)]
    yield from pending


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments and yield their anchors, offsets and sizes."""
    width = min_length - anchor_length + 1
    for texts in pieces(batches, "content"):
        data, bounds = flatten_bytes(texts["content"])
        hashes = hash_ngrams(data, anchor_length)
        anchors = _sliding_minimum(hashes, width)
        split_points = np.union1d(find_run_starts(anchors), bounds)
        text_idx = np.searchsorted(bounds, split_points[:-1], "right") - 1
        ends = np.minimum(split_points[1:], bounds[text_idx + 1] - min_length + 1)
        # Periodic text can keep the same anchor indefinitely, so cap each fragment at min_length windows.
        run_idx, chunk_idx = expand_group_indices(
            np.maximum(-((split_points[:-1] - ends) // min_length), 0)
        )
        starts = split_points[run_idx] + chunk_idx * min_length
        is_periodic = np.isin(
            anchors[starts], _find_periodic_anchors(hashes, anchors, width)
        )
        yield pa.record_batch(
            {
                "text_id": texts["text_id"].take(text_idx[run_idx]),
                "uses": texts["copies"].to_numpy()[text_idx[run_idx]] + is_periodic,
                "anchor": anchors[starts].view(np.int64),
                "offset": (starts - bounds[text_idx[run_idx]]).astype(np.int32),
                "size": (
                    np.minimum(ends[run_idx] - starts, min_length) + min_length - 1
                ).astype(np.int32),
            }
        )


def _scan_fragments(
    batches: Iterator[pa.RecordBatch], min_length: int, complete: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences of repeats within fragments.

    The input must be sorted by anchor and location, so that a repeat's first occurrence is its earliest.
    """
    for fragments in _align_batches_by_anchor(pieces(batches, "content")):
        data, bounds = flatten_bytes(fragments["content"])
        matches = find_repeats(
            data, bounds, fragments["copies"].to_numpy() > 1, min_length
        )
        matches = (
            matches.take(~matches.in_copy)
            if complete
            else matches.outermost_repetitions()
        )
        fragment_idx, source_idx = (
            np.searchsorted(bounds, pos, "right") - 1
            for pos in (matches.start, matches.earliest)
        )
        start = matches.start - bounds[fragment_idx]
        source_start = (
            fragments["position"].to_numpy()[source_idx]
            + matches.earliest
            - bounds[source_idx]
        )
        yield pa.record_batch(
            {
                "text_id": fragments["text_id"].take(fragment_idx),
                "source": fragments["doc"].take(source_idx),
                "shift": source_start - start,
                "start": start,
                "end": start + matches.length,
            }
        )


def _fragment_id() -> Column:
    return struct("anchor", xxhash64("content").alias("content_hash"))


@dataclass(frozen=True)
class _RepeatSearch:
    """A single pass of the five-step algorithm described in the module docstring.

    If ``complete`` is set, it returns all occurrences; otherwise it only needs to cover those after the earliest.
    Input texts have a ``text_id``, ``content``, a count of ``copies``, and the ``doc`` and ``position`` of the
    earliest copy.
    """

    min_length: int
    anchor_length: int
    fragments_per_anchor: int
    complete: bool

    def _shared_cuts(self, texts: DataFrame) -> DataFrame:
        """For each text, collect the offsets and sizes of the fragments whose anchor occurs more than once."""
        id_type = texts.schema["text_id"].dataType.simpleString()
        schema = f"text_id {id_type}, uses bigint, anchor bigint, offset int, size int"
        split_texts = partial(
            _split_into_fragments,
            min_length=self.min_length,
            anchor_length=self.anchor_length,
        )
        fragments = stage(
            texts.select("text_id", "copies", "content").mapInArrow(split_texts, schema)
        )
        shared_anchors = stage(
            fragments.groupBy("anchor")
            .agg(F.sum("uses").alias("uses"))
            .filter("uses > 1")
            .select("anchor")
        )
        candidates = fragments.join(
            shared_anchors.hint("shuffle_hash"), "anchor", "left_semi"
        ).groupBy("text_id")
        return candidates.agg(
            sort_array(collect_set(struct("offset", "size", "anchor"))).alias("cuts")
        )

    def _places(self, texts: DataFrame) -> DataFrame:
        """Extract the bytes of each fragment with a shared anchor, along with its ``text_id`` and ``offset``."""
        candidates = stage_and_clean_up(
            texts.sparkSession, lambda: self._shared_cuts(texts)
        )
        # The window group limit deduplicates rows map-side, before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy("text_id").orderBy("text_id")
        )
        texts = texts.withColumn("nth", row_number).filter("nth = 1")
        fragments = texts.join(candidates, "text_id").select(
            *texts.columns, inline("cuts")
        )
        return fragments.select(
            "text_id",
            "offset",
            "anchor",
            "copies",
            expr("substring(content, offset + 1, size)").alias("content"),
            struct("doc", (col("position") + col("offset")).alias("position")).alias(
                "place"
            ),
        )

    def _in_fragments(self, locations: DataFrame) -> DataFrame:
        """Deduplicate the fragments and find the occurrences of repeats within them."""
        deduped_df = locations.groupBy("anchor", "content").agg(
            F.min("place").alias("place"), F.sum("copies").alias("copies")
        )
        fragments = stage(
            deduped_df.select(
                _fragment_id().alias("text_id"),
                "anchor",
                "content",
                "copies",
                "place.*",
            )
        )
        schema = (
            f"text_id struct<anchor: bigint, content_hash: bigint>, source {DOCUMENT_KEY_TYPE}, "
            "shift bigint, start bigint, end bigint"
        )

        def scan_by_anchor(df: DataFrame) -> DataFrame:
            sorted_df = df.repartition("anchor").sortWithinPartitions(
                "anchor", "doc", "position"
            )
            return sorted_df.mapInArrow(
                partial(
                    _scan_fragments, min_length=self.min_length, complete=self.complete
                ),
                schema,
            )

        if self.anchor_length == self.min_length:
            return scan_by_anchor(fragments)
        anchor_counts = fragments.groupBy("anchor").count()
        skewed_anchors = stage(
            anchor_counts.filter(col("count") > self.fragments_per_anchor).select(
                "anchor"
            )
        )
        matches = scan_by_anchor(
            join_lookup(
                fragments, skewed_anchors, "anchor", "left_anti", spread_by="text_id"
            )
        )
        if skewed_anchors.isEmpty():
            return matches
        skewed_df = join_lookup(
            fragments, skewed_anchors, "anchor", "left_semi", spread_by="text_id"
        ).drop("anchor")
        return matches.unionByName(
            replace(self, anchor_length=self.min_length).occurrences(skewed_df)
        )

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Return the repeated spans per ``text_id``. Each first occurs at ``start + shift`` in document ``source``."""
        spark = texts.sparkSession
        locations = stage_and_clean_up(spark, lambda: self._places(texts))
        matches = stage_and_clean_up(
            spark, lambda: self._in_fragments(locations)
        ).withColumnRenamed("text_id", "fragment")
        spans = matches.join(
            locations.select(_fragment_id().alias("fragment"), "text_id", "offset"),
            "fragment",
        ).selectExpr(
            "text_id",
            "source",
            "shift - offset AS shift",
            "start + offset AS start",
            "end + offset AS end",
        )
        return (
            spans
            if self.complete
            else merge_spans(spans.repartition("text_id"), "text_id", "source", "shift")
        )


def _find_occurrences(
    docs: DataFrame, min_length: int, fragments_per_anchor: int, complete: bool
) -> DataFrame:
    texts = docs.select(
        document_key().alias("text_id"),
        null_to_empty("text").cast("binary").alias("content"),
        lit(1).cast("bigint").alias("copies"),
        document_key().alias("doc"),
        lit(0).alias("position"),
    )
    search = _RepeatSearch(
        min_length,
        max(1, round(_ANCHOR_LENGTH_RATIO * min_length)),
        fragments_per_anchor,
        complete,
    )
    return search.occurrences(texts)


def find_maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    fragments_per_anchor: int = FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return repeat groups, with one row of ``doc_id`` and ``start`` per occurrence, including the earliest.

    A group is identified by its earliest occurrence and length: ``first_doc_id``, ``first_start`` and ``length``.
    Repeats in adjacent fragments are merged if they occur at the same locations. A passage of any length is therefore
    one group, unless part of it also occurs elsewhere, in which case it may be split at that part's boundaries.
    """
    spark = docs.sparkSession
    group_cols = ["source", "start", "end"]
    matches = stage_and_clean_up(
        spark,
        lambda: _find_occurrences(
            docs, min_length, fragments_per_anchor, complete=True
        ).distinct(),
    )
    source_spans = matches.withColumns(
        {name: col(name) + col("shift") for name in ("start", "end")}
    )
    location_hashes = stage(
        source_spans.groupBy(*group_cols).agg(
            bit_xor(xxhash64("text_id", "shift")).alias("places")
        )
    )
    return merge_spans(
        source_spans.join(location_hashes, group_cols),
        "text_id",
        "shift",
        "source",
        "places",
    ).selectExpr(
        "source.doc_id AS first_doc_id",
        "start AS first_start",
        "end - start AS length",
        "text_id.doc_id",
        "start - shift AS start",
    )


def _find_spans_to_remove(
    docs: DataFrame, min_length: int, fragments_per_anchor: int
) -> DataFrame:
    spans = _find_occurrences(docs, min_length, fragments_per_anchor, complete=False)
    spans = merge_spans(spans.filter("source <> text_id OR shift <> 0"), "text_id")
    span = struct(
        col("start").cast("int").alias("start"), col("end").cast("int").alias("end")
    )
    return (
        spans.groupBy("text_id")
        .agg(sort_array(collect_list(span)))
        .toDF("doc", "removed")
    )


def _slice_outside_spans(content: Column, spans: Column) -> Column:
    """Return the segments of ``content`` outside the sorted ``spans``.

    Segments are cast to strings, which preserves their bytes, so that they can be concatenated in a single call.
    """
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content))
    return zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    fragments_per_anchor: int = FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the input.

    Adds ``removed`` (the maximal removed spans) and ``kept`` (the remaining bytes) to every row. A span may split a
    multi-byte character. Nothing is removed from null, empty or short texts. ``fragments_per_anchor`` only affects
    performance.
    """
    removed_spans = stage_and_clean_up(
        docs.sparkSession,
        lambda: _find_spans_to_remove(docs, min_length, fragments_per_anchor),
    )
    df = key_documents(docs).join(removed_spans, "doc", "left")
    df = df.select(
        "row",
        null_to_empty("row.text").cast("binary").alias("content"),
        coalesce("removed", array()).alias("removed"),
    )
    remaining_bytes = array_join(
        _slice_outside_spans(col("content"), col("removed")), ""
    ).cast("binary")
    row = (
        col("row")
        .withField("removed", col("removed"))
        .withField("kept", remaining_bytes)
    )
    return df.select(row.alias("row")).select("row.*")


def strip_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Replace ``text`` with the content left by ``remove_repeats``, for use by downstream text operators.

    Partially removed characters are dropped, as are replacement characters at the edges of the remaining segments.
    Texts with nothing to remove, including nulls, are unchanged.
    """
    df = remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("document")), min_length
    )
    segments = _slice_outside_spans(col("text").cast("binary"), col("removed"))
    valid_segments = transform(
        segments, lambda s: btrim(make_valid_utf8(s), lit("\N{REPLACEMENT CHARACTER}"))
    )
    text = when(size("removed") > 0, array_join(valid_segments, "")).otherwise(
        col("text")
    )
    return df.select(col("document").withField("text", text).alias("row")).select(
        "row.*"
    )

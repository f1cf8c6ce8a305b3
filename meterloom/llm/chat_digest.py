"""Conversation checksums, computed by parsing the formatted text, for auditing a template or an export.

Turns are parsed within their partition, and consecutive turns are combined into chunks of bounded size.
A chunk that holds a complete conversation is hashed immediately. Only the text of partial chunks is shuffled again.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meterloom.llm.chat_format import INSTRUCTION_TEMPLATE, Template, unescape

CHUNK_CHARS = 1 << 20

_DIGEST_FIELDS = {
    "conv_id": pa.int64(),
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "n_out_of_order": pa.int64(),
}
_CHUNK_FIELDS = _DIGEST_FIELDS | {
    "position": pa.int64(),
    "turns": pa.binary(),
    "loss": pa.binary(),
}
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_out_of_order")
_HASHED_COLUMNS = ("turns", "loss")
_ROWS_PER_BATCH = 32


def _chunk_turns(turns: Iterable[dict], max_chars: int) -> Iterator[list[dict]]:
    """Group each conversation's consecutive turns into chunks, ending a chunk once it reaches ``max_chars``."""
    chunk, num_chars, expected_key = [], 0, None
    for turn in turns:
        if chunk and (
            (turn["conv_id"], turn["position"]) != expected_key
            or num_chars >= max_chars
        ):
            yield chunk
            chunk, num_chars = [], 0
        chunk.append(turn)
        num_chars += sum(len(segment["text"]) for segment in turn["segments"])
        expected_key = (turn["conv_id"], turn["position"] + 1)
    if chunk:
        yield chunk


def _summarise_chunks(
    turns: Iterable[dict], template: Template, max_chars: int
) -> Iterator[dict]:
    """Yield each chunk's counts, with checksums if it is a complete conversation and the bytes to hash otherwise."""
    for chunk in _chunk_turns(turns, max_chars):
        segments = [segment for turn in chunk for segment in turn["segments"]]
        formatted = "".join(segment["text"] for segment in segments)
        parsed = [f"{role}\n{text}\n" for role, text in template.parse(formatted)]
        loss_text = "".join(
            unescape(segment["text"]) for segment in segments if segment["loss"]
        )
        content = {"turns": "".join(parsed).encode(), "loss": loss_text.encode()}
        if chunk[0]["position"] == 1 and chunk[-1]["is_last"]:
            content = {
                f"{name}_sha256": sha256(data).hexdigest()
                for name, data in content.items()
            }
        yield content | {
            "conv_id": chunk[0]["conv_id"],
            "position": chunk[0]["position"],
            "n_turns": len(parsed),
            "loss_chars": len(loss_text),
            "formatted_chars": len(formatted),
            "n_out_of_order": sum(not turn["in_order"] for turn in chunk),
        }


def _merge_chunk_digests(stretches: Iterable[dict]) -> Iterator[dict]:
    """Merge chunks, sorted by conversation and position, into one digest per conversation."""
    for (conv_id, checksum), conv_chunks in groupby(
        stretches, itemgetter("conv_id", "turns_sha256")
    ):
        if checksum:
            yield from conv_chunks
            continue
        hashers, counts = {name: sha256() for name in _HASHED_COLUMNS}, Counter()
        for chunk in conv_chunks:
            counts.update({name: chunk[name] for name in _COUNT_COLUMNS})
            for name, hasher in hashers.items():
                hasher.update(chunk[name])
        yield {"conv_id": conv_id, **counts} | {
            f"{name}_sha256": h.hexdigest() for name, h in hashers.items()
        }


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], fields: dict
) -> DataFrame:
    schema = pa.schema(fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def compute_conversation_digests(
    formatted: DataFrame,
    template: Template = INSTRUCTION_TEMPLATE,
    stretch_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Compute one row of checksums and counts per conversation from the output of ``format_turns``.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated, and ``loss_sha256`` the unescaped
    text included in the loss. Partial SHA-256 hashes cannot be combined, so the chunks of a very long conversation
    are hashed incrementally in one task and never held in memory together. The result does not depend on the chunk
    size ``stretch_chars``, row order or partitioning.
    """
    chunks = _map_rows(
        formatted,
        partial(_summarise_chunks, template=template, max_chars=stretch_chars),
        _CHUNK_FIELDS,
    )
    return _map_rows(
        chunks.repartition("conv_id").sortWithinPartitions("conv_id", "position"),
        _merge_chunk_digests,
        _DIGEST_FIELDS,
    )

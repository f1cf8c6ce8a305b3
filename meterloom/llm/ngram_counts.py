"""Look up the corpus-wide count of the n-gram ending at each token, without exploding to one row per token.

Documents are tokenised once into *blocks* of bounded size. Each block pre-aggregates its n-grams and sends the
distinct keys, as sorted 64-bit hashes, to *shards* partitioned by hash range. Each shard sums the counts from the
training blocks and responds to every block in request order. A block sends even the most frequent n-gram only
once, no task holds more than one block or shard, and each n-gram costs about six bytes to shuffle.

Tokens are the ASCII-lowercased words of a document, followed by one end token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from meterloom.functions.numbers import total
from meterloom.llm.arrays import HASH_MULTIPLIER, pieces, find_run_starts
from meterloom.operators.joins import union_tables
from meterloom.operators.lineage import releasing_shuffles, stage

# A document's data split (the ``part`` column). Counts are computed for RETAINED alone and for RETAINED + DELETED.
RETAINED, DELETED, UNSEEN = range(3)

BLOCK_BYTES = 6 << 20

_KEYS_PER_SHARD = 1_000_000
_START_TOKEN_HASH = np.uint64(1)


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, grouped by byte plane so that unused high bytes take almost no space."""
    return zstandard.compress(
        values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<u8").ravel()


def _tokenise(texts: pa.Array) -> dict[str, bytes]:
    """Dictionary-encode texts into packed vocabulary hashes, token indices and per-text token counts."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    # The end token is the empty string. Drop the empty strings produced by leading or trailing whitespace.
    vocabulary = [*words.dictionary.to_pylist(), b""]
    indices = words.indices.to_numpy()
    is_word = indices != vocabulary.index(b"")
    end_offsets = np.append(0, np.cumsum(is_word))[
        np.cumsum(word_lists.value_lengths().to_numpy())
    ]
    return {
        "vocabulary": _pack(
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        ),
        "tokens": _pack(np.insert(indices[is_word], end_offsets, len(vocabulary) - 1)),
        "lengths": _pack(np.diff(end_offsets, prepend=0) + 1),
    }


class Block:
    """The concatenated tokens of the documents in one block."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.part = row["part"]
        self.lengths = _unpack(row["lengths"]).astype(np.int64)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self._words = _unpack(row["vocabulary"])[_unpack(row["tokens"])]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hash of the n-gram ending at each token, for n from 1 to ``order``."""
        keys = self._words
        yield keys
        for _ in range(1, order):
            keys = (
                self.previous(keys, _START_TOKEN_HASH) * np.uint64(HASH_MULTIPLIER)
                + self._words
            )
            yield keys

    def counts(self, responses: pa.Table, order: int) -> Iterator[np.ndarray]:
        """Decode shard responses into the count of the n-gram ending at each token, for n from 1 to ``order``."""
        for n, keys in enumerate(self.ngrams(order), 1):
            packed_counts = (
                responses.filter(pc.field("n") == n)
                .sort_by("shard")["counts"]
                .to_pylist()
            )
            sort_order = np.argsort(keys)
            run_lengths = np.diff(find_run_starts(keys[sort_order]), append=len(keys))
            counts = np.empty(len(keys))
            counts[sort_order] = np.repeat(
                np.concatenate([_unpack(packed) for packed in packed_counts]),
                run_lengths,
            )
            yield counts


class Totals(NamedTuple):
    """Document count, token count and vocabulary size of the counted corpus."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramCounts:
    """The staged ``blocks`` and the shard responses holding their n-gram counts."""

    blocks: DataFrame
    _answers: DataFrame

    def answers(self, last_split: int) -> DataFrame:
        """Return packed ``counts`` over the splits through ``last_split``, keyed by requesting block (``asked``).

        Counts over the ``RETAINED`` split alone are only available for ``DELETED`` blocks.
        """
        counts = col("counts")[last_split]
        return self._answers.filter(counts.isNotNull()).select(
            "asked", "n", "shard", counts.alias("counts")
        )

    def totals(self, last_split: int) -> Totals:
        """Compute corpus totals over the splits through ``last_split``."""
        sizes_df = self.blocks.filter(col("part") <= last_split).agg(
            total(size("doc_ids")), total("n_tokens")
        )
        return Totals(
            *sizes_df.first(),
            *self._answers.filter("n = 1").agg(total(col("kinds")[last_split])).first(),
        )


def _tokenise_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for split in (RETAINED, DELETED, UNSEEN):
                for chunk in pieces(
                    [batch.filter(pc.equal(batch["part"], split))], "text", block_bytes
                ):
                    packed = _tokenise(chunk["text"])
                    row = {
                        "block": next(block_ids),
                        "part": split,
                        "n_tokens": int(_unpack(packed["lengths"]).sum()),
                    }
                    doc_ids = pa.array(
                        [chunk["doc_id"].to_pylist()], pa.list_(pa.int64())
                    )
                    yield pa.RecordBatch.from_pylist([row | packed]).append_column(
                        "doc_ids", doc_ids
                    )

    return docs.mapInArrow(
        tokenise_partition,
        "block bigint, part bigint, n_tokens bigint, vocabulary binary, tokens binary, lengths binary, "
        "doc_ids array<bigint>",
    )


def _build_shard_requests(blocks: DataFrame, n: int, num_shards: int) -> DataFrame:
    """Build one lookup request per block and shard, with delta-encoded n-gram hashes and their local counts."""
    shard_width = np.uint64(min(2**64 // num_shards + 1, 2**64 - 1))

    def build_block_requests(row: dict) -> Iterator[dict]:
        *_, keys = Block(row).ngrams(n)
        keys, local_counts = np.unique(keys, return_counts=True)
        shard_ids = keys // shard_width
        for start, end in pairwise([*find_run_starts(shard_ids).tolist(), len(keys)]):
            yield {
                "n": n,
                "shard": int(shard_ids[start]),
                "asked": row["block"],
                "part": row["part"],
                "key_steps": _pack(np.diff(keys[start:end], prepend=np.uint64(0))),
                "uses": _pack(local_counts[start:end]),
            }

    def build_partition_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield pa.RecordBatch.from_pylist(
                    list(build_block_requests(*batch.slice(index, 1).to_pylist()))
                )

    return blocks.mapInArrow(
        build_partition_requests,
        "n bigint, shard bigint, asked bigint, part bigint, key_steps binary, uses binary",
    )


def _build_shard_responses(questions: pa.Table) -> pa.Table:
    """Aggregate one shard's counts into one response per request. Only the first has distinct counts in ``kinds``."""
    request_keys = [
        np.cumsum(_unpack(deltas.as_py())) for deltas in questions["key_steps"]
    ]
    sizes = [len(keys) for keys in request_keys]
    splits = questions["part"].to_numpy()
    _, ngram_ids = np.unique(np.concatenate(request_keys), return_inverse=True)
    local_counts = np.concatenate(
        [_unpack(packed.as_py()) for packed in questions["uses"]]
    )
    retained_counts, train_counts = (
        np.bincount(ngram_ids, local_counts * np.repeat(splits <= last_split, sizes))
        for last_split in (RETAINED, DELETED)
    )
    counts = [
        [
            _pack(retained_counts[ids]) if split == DELETED else None,
            _pack(train_counts[ids]),
        ]
        for split, ids in zip(splits, np.split(ngram_ids, np.cumsum(sizes)[:-1]))
    ]
    distinct_counts = [
        [np.count_nonzero(retained_counts), np.count_nonzero(train_counts)],
        *[None] * (len(sizes) - 1),
    ]
    responses = questions.select(["n", "shard", "asked"]).append_column(
        "counts", pa.array(counts, pa.list_(pa.binary()))
    )
    return responses.append_column(
        "kinds", pa.array(distinct_counts, pa.list_(pa.int64()))
    )


def count_ngrams(
    docs: DataFrame, order: int, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count and look up n-grams up to ``order``. ``docs`` must have ``doc_id``, ``part`` and non-null ``text``."""
    spark = docs.sparkSession
    blocks = stage(_tokenise_into_blocks(docs, block_bytes))
    [num_tokens] = blocks.agg(total("n_tokens")).first()
    num_shards = max(
        math.ceil(num_tokens / _KEYS_PER_SHARD),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = "n bigint, shard bigint, asked bigint, counts array<binary>, kinds array<bigint>"
    # Process one n-gram order at a time, so executor disks only hold the shuffled requests for that order.
    requests_by_order = (
        _build_shard_requests(blocks, n, num_shards).groupBy("shard")
        for n in range(1, order + 1)
    )
    with releasing_shuffles(spark):
        return NgramCounts(
            blocks,
            union_tables(
                *(
                    stage(requests.applyInArrow(_build_shard_responses, schema))
                    for requests in requests_by_order
                )
            ),
        )

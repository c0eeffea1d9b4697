"""Count the training-set occurrences of the n-grams ending at each token of a corpus.

Tokens are ASCII-lowercased words, followed by one end token. N-grams are keyed by a 61-bit hash and are
never pruned. Documents are tokenised once and packed into size-bounded blocks, each processed as a unit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.functions.columns import total
from tillwise.llm.batches import lengths_to_offsets, slice_batch, split_words
from tillwise.llm.tally import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    ShardedCounter,
    compress_int64,
    delta_encode,
    unpack_totals,
    decompress_int64,
    delta_decode,
)

BLOCK_BYTES = 12 * 1024 * 1024

_HASH_BITS = 61
_BYTES_PER_ROW = 16
_SLICES_PER_BLOCK = 16
_TOKENS_PER_RESULT = 250_000
_LONGS = pa.list_(pa.int64())
_BLOBS = pa.list_(pa.binary())
_DOCUMENT_FIELDS = {
    "doc_id": _LONGS,
    "held_out": pa.list_(pa.bool_()),
    "lengths": _LONGS,
}
_BLOCK_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        **_DOCUMENT_FIELDS,
        "vocabulary": pa.binary(),
        "tokens": pa.binary(),
    }
)
_COUNTS_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, "in_training": _BLOBS, "in_document": _BLOBS}
)


@dataclass(frozen=True)
class Block:
    """Multiple documents packed into one row, with their tokens concatenated."""

    row: dict

    @property
    def lengths(self) -> np.ndarray:
        return np.array(self.row["lengths"])

    @property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]

    @property
    def is_training(self) -> np.ndarray:
        """Boolean mask of the tokens that belong to training documents."""
        return np.repeat(~np.array(self.row["held_out"]), self.lengths)

    def counts(self, n: int) -> np.ndarray:
        """Return the count of each token's n-gram in the training set."""
        return decompress_int64(self.row["in_training"][n - 1])

    def own_counts(self, n: int) -> np.ndarray:
        """Return the count of each token's n-gram in its own document."""
        return decompress_int64(self.row["in_document"][n - 1])


def count_ngrams(
    docs: DataFrame,
    order: int,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Count n-grams of up to ``order`` tokens in ``docs`` (``doc_id``, ``held_out``, ``text``).

    Only ``doc_id`` may be null. Read the result with :func:`iter_blocks`. The counts are independent of
    ``block_bytes`` and ``fan_out``.
    """
    total_bytes = docs.agg(total(F.octet_length("text") + _BYTES_PER_ROW)).first()[0]
    n_senders = max(1, math.ceil(total_bytes / block_bytes))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counter = ShardedCounter(
        order << _HASH_BITS,
        n_senders,
        min(max(order * n_senders, n_partitions), order * fan_out),
        fan_out,
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield from counter.ask(
                block.row["sender"], *_count_distinct_keys(block, order)
            ).to_batches()

    # Sort so that a retried task produces the same blocks.
    sorted_docs = docs.sortWithinPartitions("doc_id", "held_out", "text")
    packed = sorted_docs.mapInArrow(
        partial(_build_blocks, block_bytes=block_bytes),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    blocks = packed.repartition("sender")
    responses = counter.answer(
        blocks.mapInArrow(build_requests, from_arrow_schema(REQUEST_SCHEMA))
    )
    cogrouped = blocks.groupBy("sender").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block, totals: _map_totals_to_tokens(block, totals, order),
        from_arrow_schema(_COUNTS_SCHEMA),
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield Block(batch.slice(row_idx, 1).to_pylist()[0])


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise batches in small slices and pack them into blocks of about ``block_bytes`` of input."""
    slice_bytes = math.ceil(block_bytes / _SLICES_PER_BLOCK)
    parts = (
        part
        for batch in batches
        for part in slice_batch(batch, pc.binary_length(batch["text"]), slice_bytes)
    )
    for block_idx, first_part in enumerate(parts):
        tokenised, input_bytes = [], 0
        for part in chain([first_part], parts):
            tokenised.append(_tokenise(part))
            input_bytes += part.nbytes
            if input_bytes >= block_bytes:
                break
        sender = (
            xxhash.xxh3_64_intdigest(
                f"{TaskContext.get().partitionId()}/{block_idx}".encode()
            )
            >> 1
        )
        yield pa.RecordBatch.from_pylist(
            [{"sender": sender, **_pack_block(tokenised)}], _BLOCK_SCHEMA
        )


def _tokenise(docs: pa.RecordBatch) -> dict:
    """Return the non-text columns, the document ``lengths`` in tokens, and the flattened token ``hashes``."""
    words, doc_idx = split_words(pc.ascii_lower(docs["text"]))
    encoded = words.cast(pa.binary()).dictionary_encode()
    # Words are never empty, so the empty string can serve as the end token.
    vocabulary = [*encoded.dictionary.to_numpy(zero_copy_only=False), b""]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.bincount(doc_idx, minlength=len(docs))
    tokens = np.insert(
        encoded.indices.to_numpy(), np.cumsum(word_counts), len(vocabulary) - 1
    )
    return {
        **docs.drop_columns("text").to_pydict(),
        "lengths": word_counts + 1,
        "hashes": hashes[tokens],
    }


def _pack_block(parts: list[dict]) -> dict:
    """Concatenate tokenised slices and dictionary-encode their token hashes, most frequent first."""
    tokens, vocabulary = pd.factorize(
        np.concatenate([part.pop("hashes") for part in parts]), size_hint=1
    )
    frequency_order = np.lexsort((vocabulary, -np.bincount(tokens)))
    return {
        **{
            name: list(chain.from_iterable(part[name] for part in parts))
            for name in _DOCUMENT_FIELDS
        },
        "vocabulary": delta_encode(vocabulary[frequency_order]),
        "tokens": compress_int64(np.argsort(frequency_order)[tokens]),
    }


def _ngram_keys(block: Block, n: int) -> np.ndarray:
    """Return the key of the n-gram ending at each token. Higher-order n-grams have larger keys."""
    keys = token_hashes = delta_decode(block.row["vocabulary"])[
        decompress_int64(block.row["tokens"])
    ]
    for _ in range(n - 1):
        keys = np.roll(keys, 1)
        keys[block.starts] = 1
        keys = pd.util.hash_array(keys) + token_hashes
    return keys >> np.uint64(64 - _HASH_BITS) | np.uint64(n - 1 << _HASH_BITS)


def _count_distinct_keys(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's sorted distinct n-gram keys and their counts in its training documents."""
    is_held_out = ~block.is_training
    all_keys, all_counts = [], []
    for n in range(1, order + 1):
        keys = _ngram_keys(block, n)
        distinct_keys, counts = np.unique(keys, return_counts=True)
        held_out_keys, held_out_counts = np.unique(
            keys[is_held_out], return_counts=True
        )
        counts[np.searchsorted(distinct_keys, held_out_keys)] -= held_out_counts
        all_keys.append(distinct_keys)
        all_counts.append(counts.astype(np.int32))
    return np.concatenate(all_keys), np.concatenate(all_counts)


def _map_totals_to_tokens(
    blocks: pa.Table, responses: pa.Table, order: int
) -> pa.Table:
    """Map the totals of a block's distinct keys back to its tokens, then split it into smaller rows."""
    (block,) = iter_blocks(blocks.to_batches())
    first_doc_idx = np.unique(block.starts // _TOKENS_PER_RESULT, return_index=True)[1]
    rows = [
        {
            **{name: block.row[name][start:end] for name in _DOCUMENT_FIELDS},
            "in_training": [],
            "in_document": [],
        }
        for start, end in pairwise([*first_doc_idx, None])
    ]
    splits = block.starts[first_doc_idx[1:]]
    key_offset = 0
    for n in range(1, order + 1):
        key_idx, in_doc_counts = _index_and_count_ngrams(block, n)
        totals = unpack_totals(responses)[key_offset:][key_idx]
        for row, in_training, in_document in zip(
            rows, np.split(totals, splits), np.split(in_doc_counts, splits)
        ):
            row["in_training"].append(compress_int64(in_training))
            row["in_document"].append(compress_int64(in_document))
        key_offset += key_idx.max() + 1
    return pa.Table.from_pylist(rows, _COUNTS_SCHEMA)


def _index_and_count_ngrams(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per token, its n-gram's index among the distinct keys and its count within the document."""
    sort_idx, is_new_key = _argsort_with_boundaries(_ngram_keys(block, n))
    doc_idx = np.repeat(np.arange(len(block.lengths), dtype=np.int32), block.lengths)
    run_ids = np.cumsum(
        is_new_key | _mark_run_starts(doc_idx[sort_idx]), dtype=np.int32
    )
    key_idx, in_doc_counts = np.empty((2, len(sort_idx)), np.int32)
    key_idx[sort_idx] = np.cumsum(is_new_key, dtype=np.int32) - 1
    in_doc_counts[sort_idx] = np.bincount(run_ids).astype(np.int32)[run_ids]
    return key_idx, in_doc_counts


def _argsort_with_boundaries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of ``keys`` and a mask of where each new key starts in sorted order."""
    sort_idx = np.argsort(keys, kind="stable")
    return sort_idx, _mark_run_starts(keys[sort_idx])


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])

"""Utilities for applying NumPy and Arrow functions to text in size-bounded batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.documents import text_or_empty

SLICE_BYTES = 1024 * 1024

TextBatchFunction = Callable[[pa.Array], Mapping[str, ArrayLike]]


def map_texts(
    df: DataFrame,
    batch_fn: TextBatchFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``schema``, computed from it by ``batch_fn``.

    ``batch_fn`` receives about ``slice_bytes`` of whole texts per call. Nulls are passed as empty strings,
    and invalid UTF-8 bytes as replacement characters.
    """
    sanitized = df.withColumn("text", F.make_valid_utf8(text_or_empty()))
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow's own pool would retain freed memory, making it unavailable to NumPy and later tasks.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            for batch_slice in slice_batch(
                batch, pc.binary_length(batch["text"]), slice_bytes
            ):
                computed_columns = batch_fn(batch_slice["text"].cast(pa.string()))
                result = batch_slice.drop_columns("text")
                for field in arrow_schema:
                    result = result.append_column(
                        field, pa.array(computed_columns[field.name], field.type)
                    )
                yield result
            pa.default_memory_pool().release_unused()

    return sanitized.mapInArrow(
        process_batches, StructType([*df.drop("text").schema, *computed_schema])
    )


def slice_batch(
    batch: pa.RecordBatch, row_sizes: ArrayLike, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of the batch, each no larger than ``limit`` plus the size of its last row."""
    row_sizes = np.asarray(row_sizes, dtype=np.int64)
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, along with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

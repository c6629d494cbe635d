"""Shared helpers for text operators: column names, word splitting and running Python kernels in bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covercast.llm.ragged import run_starts

DOC_ID = "doc_id"
TEXT = "text"
WHITESPACE_CHARS = r"\x20\x09-\x0D"
CHUNK_BYTES = 4 * 1024 * 1024

# Maps a batch of UTF-8 encoded texts to one sequence of values per output column.
Kernel = Callable[[pa.BinaryArray], Sequence[Sequence]]


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(TEXT), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it at each use in an array function."""
    return transform(array(value), body)[0]


def map_texts(
    docs: DataFrame, kernel_factory: Callable[[], Kernel], output_ddl: str
) -> DataFrame:
    """Apply a kernel to the texts, returning ``doc_id`` and the ``output_ddl`` columns for each input row.

    Each task creates one kernel and calls it on chunks of about ``CHUNK_BYTES``, so memory use scales with the longest
    text rather than the partition size. Null texts are passed to the kernel as empty bytes, and their nulls are
    restored in any output column named ``text``.
    """
    input_df = docs.select(DOC_ID, col(TEXT).cast("binary").alias(TEXT))
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for chunk in iter_text_chunks(batches):
            outputs = zip(arrow_schema, kernel(chunk[TEXT].fill_null(b"")), strict=True)
            results = {
                field.name: pa.array(values, field.type) for field, values in outputs
            }
            if TEXT in results:
                results[TEXT] = pc.if_else(chunk[TEXT].is_valid(), results[TEXT], None)
            yield pa.record_batch({DOC_ID: chunk[DOC_ID], **results})

    return input_df.mapInArrow(
        process_partition, StructType([input_df.schema[DOC_ID], *output_schema])
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with at most ``CHUNK_BYTES`` of text, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[TEXT]).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(sizes) - sizes) // CHUNK_BYTES)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def decode_texts(texts: pa.BinaryArray) -> list[str]:
    """Decode UTF-8 texts to Python strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]

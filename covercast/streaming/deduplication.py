"""Message deduplication for streams with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_messages(messages: DataFrame, id_col: str) -> DataFrame:
    """Keep the first row seen for each message ID across the whole stream. Select the required columns beforehand.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a heavily repeated ID would overload a single task.
    To reduce this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = (
                batch[id_col]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            yield batch.take(np.unique(encoded_ids, return_index=True)[1])

    return messages.mapInArrow(
        deduplicate_within_batches, messages.schema
    ).dropDuplicates([id_col])

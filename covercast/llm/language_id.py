"""Language identification with a byte-level bidirectional recurrent network.

The network predicts language probabilities for every byte. Document probabilities are the mean over all bytes, and
spans are runs of bytes with the same label. Long texts are split into segments for batched inference. Each segment
overlaps its neighbours by a margin, which warms up the hidden state in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from covercast.llm import gru
from covercast.llm.ragged import sizes_to_offsets, concat_ranges, run_starts
from covercast.llm.texts import TEXT, map_texts, decode_texts
from covercast.sources.storage import read_json, write_json

UNDETERMINED = "und"
WINDOW_BYTES = 64
SEGMENT_BYTES = 1024
MARGIN_BYTES = WINDOW_BYTES
SEGMENT_BATCH_SIZE = 384
SAMPLE_ROWS = 8000
EXCERPT_BYTES = 4 * WINDOW_BYTES
_LETTER_PATTERN = r"\p{L}"
_OUTPUT_SCHEMA = "lang_pred string, score double, byte_share double, probabilities map<string, double>"
_SPANS_SCHEMA = "spans array<struct<start: long, end: long, lang: string>>"


class _SegmentBatch(NamedTuple):
    """Predictions for a batch of segments.

    ``owners`` holds each segment's text index. ``places`` holds byte offsets into the concatenated texts, indexed by
    time step and segment, and ``chances`` holds the language probabilities of those bytes. The ``inside`` mask is
    false for margins and padding, so every byte counts in exactly one segment.
    """

    owners: np.ndarray
    places: np.ndarray
    inside: np.ndarray
    chances: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their classifier. ``network`` is None if there was no usable training data."""

    languages: tuple[str, ...]
    network: gru.GruNetwork | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file on any file system that Spark supports."""
        network = self.network and [weights.tolist() for weights in self.network]
        write_json(spark, path, {"languages": self.languages, "network": network})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        payload = read_json(spark, path)
        network = payload["network"] and gru.GruNetwork(
            *(np.array(weights, np.float32) for weights in payload["network"])
        )
        return cls(tuple(payload["languages"]), network)

    def pooled(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean byte probability and the fraction of bytes per label, both shaped (texts, languages)."""
        totals = np.zeros((2, len(texts), len(self.languages)))
        for text_indices, _, core_mask, probs in self._read(texts):
            for total, values in zip(totals, (probs, probs == probs.max(axis=0))):
                np.add.at(total, text_indices, (values * core_mask).sum(axis=1).T)
        return tuple(
            totals / np.maximum(totals.sum(axis=2, keepdims=True), np.finfo(float).tiny)
        )

    def smoothed_labels(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's per-byte language indices, smoothed over ``MARGIN_BYTES`` on either side."""
        offsets = sizes_to_offsets(list(map(len, texts)))
        window_size = 2 * MARGIN_BYTES + 1
        labels = np.zeros(offsets[-1], np.int32)
        for _, positions, core_mask, probs in self._read(texts):
            prefix_sums = np.pad(
                probs, ((0, 0), (MARGIN_BYTES + 1, MARGIN_BYTES), (0, 0))
            ).cumsum(axis=1)
            labels[positions[core_mask]] = (
                prefix_sums[:, window_size:] - prefix_sums[:, :-window_size]
            ).argmax(axis=0)[core_mask]
        return np.split(labels, offsets[1:-1])

    def determines(self, text: str) -> bool:
        """Return whether the model has at least one language and the text contains a letter."""
        return bool(self.languages and regex.search(_LETTER_PATTERN, text))

    def _read(self, texts: list[bytes]) -> Iterator[_SegmentBatch]:
        if self.network is None:
            return
        flat_bytes = np.frombuffer(b"".join(texts), np.uint8)
        offsets = sizes_to_offsets(list(map(len, texts)))
        segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), segment_counts)
        core_starts = offsets[text_indices] + SEGMENT_BYTES * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        starts = np.maximum(core_starts - MARGIN_BYTES, offsets[text_indices])
        ends = np.minimum(
            core_starts + SEGMENT_BYTES + MARGIN_BYTES, offsets[text_indices + 1]
        )
        # Batch segments by length so that short texts are not padded to the length of long ones.
        longest_first = np.argsort(starts - ends, kind="stable")
        for batch_start in range(0, len(text_indices), SEGMENT_BATCH_SIZE):
            batch = longest_first[batch_start : batch_start + SEGMENT_BATCH_SIZE]
            positions = (
                starts[batch]
                + np.arange(ends[batch[0]] - starts[batch[0]])[:, np.newaxis]
            )
            valid_mask = positions < ends[batch]
            token_ids = np.where(
                valid_mask,
                flat_bytes.take(positions, mode="clip"),
                np.uint16(gru.PADDING_ID),
            )
            core_mask = (
                valid_mask
                & (positions >= core_starts[batch])
                & (positions < core_starts[batch] + SEGMENT_BYTES)
            )
            yield _SegmentBatch(
                text_indices[batch],
                positions,
                core_mask,
                gru.probabilities(self.network, token_ids.T),
            )


def train_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    units: int = 8,
    steps: int = 250,
    seed: int = 42,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``sample_rows`` rows, with an equal quota per language.

    Each sampled row contributes a 256-byte excerpt at a random offset. Sampling uses a hash of the text, so it is
    independent of partitioning and duplicates count once. Rows with a null language or no letters are ignored. Eight
    hidden ``units`` per direction are enough for a handful of languages; increase this for larger label sets.
    """
    text_bytes = col(TEXT).cast("binary")
    text_hash = xxhash64(lit(seed), TEXT)
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col(TEXT).rlike(_LETTER_PATTERN)
    )
    counts = dict(
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct(text_hash))
        .limit(sample_rows + 1)
        .collect()
    )
    if len(counts) > sample_rows:
        raise ValueError(
            f"there are more languages than the {sample_rows} rows of the sample"
        )
    if not counts:
        return LanguageModel((), None)

    languages = sorted(counts)
    quota = sample_rows // len(counts)
    # Oversample slightly and rank only the sampled rows, which caps the sample size without sorting the full table.
    fractions = [(1.2 * quota + 20) / max(counts[lang], 1) for lang in languages]
    oversampled = valid_docs.filter(
        text_hash / 2.0**64 + 0.5
        <= map_from_arrays(lit(languages), lit(fractions))[col("lang")]
    )
    start = (
        pmod(
            text_hash, greatest(length(text_bytes) - (EXCERPT_BYTES - 1), lit(1))
        ).cast("int")
        + 1
    )
    excerpts = oversampled.select(
        "lang",
        text_hash.alias("draw"),
        substring(text_bytes, start, EXCERPT_BYTES).alias("excerpt"),
    )
    ranked = excerpts.distinct().withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = sorted(ranked.filter(col("rank") <= quota).collect())

    windows, text_indices = _build_training_windows(
        [bytes(row.excerpt) for row in sample]
    )
    labels = np.array([languages.index(row.lang) for row in sample])[text_indices]
    return LanguageModel(
        tuple(languages), gru.train(windows, labels, units, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred``, its ``score`` and per-language ``probabilities``.

    ``byte_share`` is the fraction of bytes labelled ``lang_pred``; it is low for mixed-language documents. The result
    is ``und`` with score 0 if the text is null or has no letters, or if the model had no training data. Long texts are
    not truncated, and ties are broken alphabetically. The output has one row per input row, including duplicates and
    rows with a null id. Empty input produces empty output.
    """

    def predict_batch(texts: pa.BinaryArray) -> list[tuple]:
        rows = []
        for text, probs, byte_shares in zip(
            decode_texts(texts), *model.pooled(texts.to_pylist())
        ):
            if model.determines(text):
                best = probs.argmax()
                rows.append(
                    (
                        model.languages[best],
                        probs[best],
                        byte_shares[best],
                        list(zip(model.languages, probs)),
                    )
                )
            else:
                rows.append((UNDETERMINED, 0.0, 0.0, []))
        return list(zip(*rows))

    return map_texts(docs, lambda: predict_batch, _OUTPUT_SCHEMA)


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the ``[start, end)`` code point ranges that each have a single ``lang``.

    Spans cover the whole text in order, and passages of only a few words are merged into the surrounding span. Null
    and empty texts have no spans; any other text that ``identify_languages`` labels ``und`` has one ``und`` span. Ties
    are broken alphabetically. The output has one row per input row, including duplicates and rows with a null id.
    Empty input produces empty output.
    """

    def build_spans(text: str, labels: np.ndarray) -> list[tuple[int, int, str]]:
        if not model.determines(text):
            return [(0, len(text), UNDETERMINED)] if text else []
        # Label each code point by its first byte, skipping UTF-8 continuation bytes (10xxxxxx).
        labels = labels[np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10]
        starts = run_starts(labels).tolist()
        return [
            (start, end, model.languages[labels[start]])
            for start, end in zip(starts, [*starts[1:], len(text)])
        ]

    def predict_batch(texts: pa.BinaryArray) -> list[list]:
        decoded = decode_texts(texts)
        return [
            list(
                map(
                    build_spans,
                    decoded,
                    model.smoothed_labels([text.encode() for text in decoded]),
                )
            )
        ]

    return map_texts(docs, lambda: predict_batch, _SPANS_SCHEMA)


def _build_training_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into ``WINDOW_BYTES`` windows, padding the last, and return them with their text indices."""
    sizes = np.array([len(text) for text in texts], np.int64)
    window_counts = -(-sizes // WINDOW_BYTES)
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES) for text, count in zip(texts, window_counts)
    )
    windows = np.frombuffer(padded, np.uint8).astype(np.uint16)
    pad_sizes = window_counts * WINDOW_BYTES - sizes
    windows[
        concat_ranges(np.cumsum(window_counts) * WINDOW_BYTES - pad_sizes, pad_sizes)
    ] = gru.PADDING_ID
    return windows.reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(texts)), window_counts
    )

"""Streaming model inference on incoming messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from covercast.learning.model import PROBABILITY, load_model, extract_raw_scores, score
from covercast.operators.cleaning import with_true_label
from covercast.operators.comparison import RAW_SCORE
from covercast.operators.confusion import PREDICTION
from covercast.operators.projection import select_columns
from covercast.spec import TRUE_LABEL
from covercast.streaming.deduplication import deduplicate_messages
from covercast.streaming.sinks import create_append_writer, start


def score_messages(
    messages: DataFrame,
    model_root: str,
    id_col: str,
    keep_cols: Sequence[str],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score deduplicated messages with the latest model at ``model_root`` and append to the ``predictions`` table.

    The model is loaded when the stream starts. Messages with feature values unseen in training are not dropped.
    """
    model = load_model(messages.sparkSession, model_root)
    passthrough_cols = [id_col, *keep_cols, TRUE_LABEL]
    projected_df = select_columns(
        with_true_label(messages, model.spec), [*passthrough_cols, *model.spec.features]
    )
    scored_df = extract_raw_scores(
        score(model, deduplicate_messages(projected_df, id_col))
    )
    predictions = select_columns(
        scored_df, [*passthrough_cols, RAW_SCORE, PROBABILITY, PREDICTION]
    )
    return start(
        messages.sparkSession,
        create_append_writer(predictions, f"{output}/predictions"),
        output,
        every,
    )

"""From raw documents to token ids: filter, remove repeated lines and near duplicates, mix the sources, and encode.

Each stage consumes the full output of the previous one. All but the last preserve their input columns, including any
extra ones. Null, empty and very long texts, ties, duplicate rows and empty tables are handled as documented by each
stage's operator; in an end-to-end run, texts without words are dropped by the first stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from covercast.llm import bpe
from covercast.llm.line_dedup import drop_repeated_lines
from covercast.llm.mixing import mix_sources
from covercast.llm.pretokens import resolve_tokenizer_path
from covercast.llm.quality import filter_by_quality
from covercast.llm.queries import ENCODING_TOKENIZER, documents, with_token_digests
from covercast.llm.simhash import drop_near_duplicates
from covercast.session import create_cli_session
from covercast.sources.storage import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules, including duplicates. Null and empty texts fail as too short."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines retained by a later document, keeping all rows. Recomputes ``n_chars`` (null for null text)."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source, emitting each row 0 to 2 times. Null counts as a source; texts without words are dropped."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded text. Null text has none."""
    return with_token_digests(
        bpe.encode(docs, resolve_tokenizer_path(ENCODING_TOKENIZER), with_decoded=True)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is staged as Parquet in shared storage and reread."""
    docs = documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    options = parser.parse_args()
    run(create_cli_session(), options.data).write.parquet(options.output)

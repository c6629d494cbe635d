"""Queries that run each operator on a full table with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_union,
    col,
    concat_ws,
    crc32,
    isnull,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from covercast.functions.columns import any_of
from covercast.llm import bpe, license_rules, neighbours, quality
from covercast.llm.gray_index import FINGERPRINT
from covercast.llm.language_id import identify_languages, train_language_model
from covercast.llm.licenses import scan_licenses
from covercast.llm.line_dedup import dedup_lines
from covercast.llm.mixing import plan_mix
from covercast.llm.pretokens import resolve_tokenizer_path
from covercast.llm.pseudonyms import pseudonymize
from covercast.llm.simhash import find_near_duplicate_groups
from covercast.llm.texts import DOC_ID, text_or_empty
from covercast.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_MODULUS = 20
# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.covercast.pseudonyms.secret"
DEMO_KEY = "a public key, for trials only"

log = logging.getLogger(__name__)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate MIT, Apache and General Public License mentions in each document and list all detected licenses."""
    base_rule_ids = [
        license_rules.RULES.index(rule) for rule in license_rules.BASE_PHRASE_RULES
    ]
    scanned_df = scan_licenses(documents(spark, data_dir))
    return scanned_df.withColumn(
        "base",
        F.filter("detections", lambda detection: detection["rule"].isin(base_rule_ids)),
    ).select(
        DOC_ID,
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        concat_ws(",", sort_array(array_distinct("base.label"))).alias("base_labels"),
        concat_ws(",", sort_array(array_union("base.label", "labels"))).alias("labels"),
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(documents(spark, data_dir))
    return groups_df.withColumn(FINGERPRINT, lpad(lower(F.hex(FINGERPRINT)), 16, "0"))


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII and secrets in each document and report the number and kinds of replacements."""
    key = spark.conf.get(SECRET_CONFIG_KEY, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    return pseudonymize(documents(spark, data_dir), key.encode()).select(
        DOC_ID,
        "text",
        size("findings").cast("long").alias("n_replaced"),
        concat_ws(",", sort_array(array_distinct("findings.kind"))).alias("kinds"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a 4,096-token context window."""
    counts_df = count_tokens(
        documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(DOC_ID, "n_bytes", "n_tokens", over_limit, "n_whole")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    report = (
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    )
    evaluated_df = quality.evaluate_quality(documents(spark, data_dir), report=report)
    base_failed = any_of(
        rule.rejects(col(rule.measure.__name__), col("n_words"))
        for rule in quality.BASE_RULES
    )
    return evaluated_df.withColumns(
        {"base_failed": base_failed, "kept": isnull("rejected_by")}
    ).drop("rejected_by")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines and those dropped in favour of a later document, and hash the remaining text."""
    deduped_df = dedup_lines(documents(spark, data_dir))
    return deduped_df.select(
        DOC_ID, "n_lines", "n_dropped", sha2(text_or_empty(), 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that each document gives to a mix of 150% of the corpus, with sources weighing 5, 2 and 1 in turn."""
    return plan_mix(documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the 25% of documents held out from training."""
    docs = documents(spark, data_dir)
    is_held_out = crc32(col(DOC_ID).cast("string")) % 4 == 2
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        DOC_ID, is_held_out.alias("held_out"), "lang_pred", "score", "byte_share"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries_df = vectors_df.filter(col(neighbours.VEC_ID) % QUERY_SAMPLE_MODULUS == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df), queries_df, NUM_NEIGHBOURS
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    return with_token_digests(
        bpe.encode(documents(spark, data_dir), tokenizer_path, with_decoded=True)
    ).drop(bpe.TOKEN_IDS)


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids`` for documents that were encoded and decoded."""
    return encoded_df.select(
        DOC_ID,
        size(bpe.TOKEN_IDS).cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col(bpe.TOKEN_IDS).cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.DECODED, 256).alias("decoded_sha256"),
        bpe.TOKEN_IDS,
    )

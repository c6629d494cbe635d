"""Tests that quality metrics match a reference and that rule order does not affect which documents pass."""

import re
from collections import Counter

from pyspark.sql.functions import assert_true, size

from covercast.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import get_physical_plan

QUALITY_METRICS = (
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
)
# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_words": "buy these pills today " * 30,
    "symbols": generate_text(2).replace(" ", "### "),
    "word_length": " ".join(
        generate_text(seed, 3).replace(" ", "") for seed in range(60)
    ),
    "repeated_lines": "\n".join(
        f"{generate_text(seed, 3)}\nSubscribetoournewsletter" for seed in range(30)
    ),
    "digits": " ".join(str(i * 7919) for i in range(1, 80)),
    "undecoded": generate_text(3).replace("th", "�"),
    "placeholder": generate_text(4) + " Lorem ipsum dolor sit amet.",
}


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    # The longest text has enough trigrams to cause collisions in their short hashes.
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        generate_text(5, 250_000),
    ]
    rows = collect_sorted_by_id(
        quality.evaluate_quality(documents(spark, texts), report=QUALITY_METRICS)
    )
    assert [tuple(row)[1:6] for row in rows] == [
        reference_metrics(text) for text in texts
    ]


def test_rules_reject_low_quality_text_and_keep_clean_text(spark):
    clean_texts = [
        generate_text(seed, num_words, lang)
        for seed, num_words in enumerate([50, 300, 20_000])
        for lang in ("en", "de", "fr")
    ]
    docs = documents(spark, [*LOW_QUALITY_TEXTS.values(), *clean_texts])
    assert [
        row.rejected_by for row in collect_sorted_by_id(quality.evaluate_quality(docs))
    ] == [*LOW_QUALITY_TEXTS, *[None] * len(clean_texts)]
    assert [
        row.text
        for row in collect_sorted_by_id(
            quality.filter_by_quality(docs, quality.RULES[::-1], sample_rows=0)
        )
    ] == clean_texts


def test_cheap_selective_rules_are_ordered_first(spark):
    docs = documents(spark, [generate_text(seed, 3000) for seed in range(60)])
    rules = [
        quality.Rule("idle", quality.n_words, lambda count, _: count < 0),
        quality.Rule("dear", quality.n_repeat_words, lambda repeats, _: repeats >= 0),
        quality.Rule("cheap", quality.n_words, lambda count, _: count > 0),
    ]
    profiles = quality.profile_rules(docs, rules)
    assert [(profile.rule.name, profile.rejected) for profile in profiles] == [
        ("cheap", 1),
        ("dear", 1),
        ("idle", 0),
    ]


def test_rules_short_circuit_after_rejection(spark):
    asserting_rule = quality.Rule(
        "trap",
        lambda text, words: assert_true(size(words) >= 50),
        lambda value, _: value.isNotNull(),
    )
    docs = documents(spark, ["too short", generate_text(1)])
    assert (
        quality.filter_by_quality(
            docs, [quality.RULES[0], asserting_rule], sample_rows=0
        ).count()
        == 1
    )


def test_query_matches_labels_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    rows = collect_sorted_by_id(result_df)
    expected = [reference_metrics(text) for text in read_document_texts(sample_dir)]
    assert [tuple(row)[1:7] for row in rows] == [
        (*m, m[0] < 50 or 2 * m[4] > m[0]) for m in expected
    ]
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
    assert not any(row.kept and row.base_failed for row in rows)

"""Test token counts and BPE encoding against SentencePiece and Hugging Face Tokenizers."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from covercast.llm import bpe, queries, token_counts
from covercast.llm.pretokens import read_bpe_file, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import get_physical_plan, table

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 30_000, "de"),
    generate_text(2, 200, "fr"),
    "ab" * 20_000,
]
JSON_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_STRATEGY = st.text(
    st.one_of(st.sampled_from(" \n'stethain▁"), st.characters(codec="utf-8")),
    max_size=80,
)


@pytest.fixture(scope="module", params=JSON_FILES)
def encoder_and_library(request):
    path = resolve_tokenizer_path(request.param)
    return bpe.BpeEncoder(bpe.Vocabulary(read_bpe_file(path))), Tokenizer.from_file(
        str(path)
    )


@pytest.fixture(scope="module")
def model_and_library():
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    return token_counts.load_tokenizer(path), SentencePieceProcessor(
        model_file=str(path)
    )


def reference_token_ids(tokenizer_name, texts):
    path, texts = str(resolve_tokenizer_path(tokenizer_name)), [
        text or "" for text in texts
    ]
    if tokenizer_name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    reference = Tokenizer.from_file(path)
    return [reference.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", *JSON_FILES])
def test_token_counts_match_reference(spark, name):
    rows = collect_sorted_by_id(
        token_counts.count_tokens(documents(spark, TEXTS), resolve_tokenizer_path(name))
    )
    assert [row.n_tokens for row in rows] == [
        len(ids) for ids in reference_token_ids(name, TEXTS)
    ]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in TEXTS
    ]
    assert 0 < sum(row.n_whole for row in rows) < sum(row.n_tokens for row in rows)


@settings(max_examples=300, deadline=None, database=None)
@given(text=TEXT_STRATEGY)
def test_per_pretoken_counts_sum_to_reference_count(model_and_library, text):
    tokenizer, reference = model_and_library
    assert sum(tokenizer.merged_lengths(tokenizer.split(text))) == len(
        reference.encode(text)
    )


def test_single_token_pretokens_exclude_entries_unreachable_by_merges(tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    model = {
        "type": "BPE",
        "vocab": vocabulary,
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    spec = {
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": {"type": "WhitespaceSplit"},
        "model": model,
    }
    (tmp_path / "tiny.json").write_text(json.dumps(spec))
    assert token_counts.find_single_token_pretokens(
        token_counts.load_tokenizer(tmp_path / "tiny.json")
    ) == set(vocabulary) - {"abc"}


def test_token_count_query_flags_long_documents_without_shuffle(spark, sample_dir):
    counts_df = queries.token_counts(spark, sample_dir)
    expected = [
        len(ids)
        for ids in reference_token_ids(
            "piece_bpe_32k.model", read_document_texts(sample_dir)
        )
    ]
    assert [
        (row.n_tokens, row.over_limit) for row in collect_sorted_by_id(counts_df)
    ] == [(n, n > 4096) for n in expected]
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("name", JSON_FILES)
def test_encode_and_decode_match_reference(spark, name):
    path = resolve_tokenizer_path(name)
    expected = reference_token_ids(name, TEXTS)
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, TEXTS), path), path)
    )
    reference = Tokenizer.from_file(str(path))
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_matches_reference_for_arbitrary_text(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    assert encoder.encode(texts).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encode_matches_reference_for_latin_characters(encoder_and_library):
    encoder, reference = encoder_and_library
    texts = [
        f"a{char}b {char} 1{char}. '{char}{char}" for char in map(chr, range(0x400))
    ]
    assert encoder.encode(texts).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_most_byte_pairs_are_not_mergeable():
    mergeable = bpe.Vocabulary(
        read_bpe_file(resolve_tokenizer_path("word_bpe_49k.json"))
    ).joinable
    assert mergeable[ord("t"), ord("h")] and not mergeable[ord("q"), "ß".encode()[0]]
    assert mergeable.mean() < 0.1


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = table(
        spark,
        "token_ids array<int>, decoded int",
        [(None, 1), ([], 1), ([64, None, -1, 10**6, 65, 127], 1)],
    )
    decoded_df = bpe.decode(token_ids_df, resolve_tokenizer_path("byte_bpe_50k.json"))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "ab�"]


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, sample_dir):
    reference = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(reference.decode(ids, skip_special_tokens=False)),
        )
        for ids in reference_token_ids(
            "word_bpe_49k.json", read_document_texts(sample_dir)
        )
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(queries.bpe_round_trip(spark, sample_dir))
    ] == expected

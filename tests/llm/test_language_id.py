"""Tests for language identification, including GRU gradients and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from covercast.llm import gru, queries
from covercast.llm.language_id import (
    LanguageModel,
    identify_languages,
    detect_language_spans,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["en"] * 300 + ["de"] * 30 + ["fr"] * 30
    texts = [generate_text(seed, 60, lang) for seed, lang in enumerate(langs)]
    return documents(
        spark,
        [*texts, None, "123", generate_text(1)],
        langs=[*langs, "no text", "no letter", None],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_rows=90, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.init_network(3, 2, rng, np.float64)
    windows = np.array([[1, 2, 0, 1, 2], [2, 2, 1, gru.PADDING_ID, gru.PADDING_ID]])
    labels = np.array([0, 1])

    def loss(weights):
        return -np.log(
            gru.probabilities(weights, windows)[labels, :, [0, 1]][
                windows != gru.PADDING_ID
            ]
        ).mean()

    for name, weights, gradient in zip(
        network._fields, network, gru.compute_gradient(network, windows, labels)
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        delta = loss(network._replace(**{name: weights + step})) - loss(
            network._replace(**{name: weights - step})
        )
        assert delta / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=0
        ), name


def test_gru_is_bidirectional_and_ignores_padding():
    network = gru.init_network(4, 2, np.random.default_rng(0), np.float64)
    baseline, *perturbed = gru.probabilities(
        network, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]])
    ).T
    assert not any(
        np.allclose(baseline[1], probs[1], atol=1e-7, rtol=0) for probs in perturbed
    )
    assert np.allclose(
        gru.probabilities(network, np.array([[1, 2, 3, gru.PADDING_ID]])).T[0],
        [*baseline, [0, 0]],
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    langs = dict(
        queries.documents(spark, sample_dir).select("doc_id", "lang").collect()
    )
    rows = queries.language_id(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert len(rows) == len(langs)
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_long_text_prediction_uses_all_bytes(spark, model):
    english = generate_text(1, 10_000)
    german = generate_text(2, 30_000, "de")
    [row] = identify_languages(
        documents(spark, [f"{english} {german}"]), model
    ).collect()
    assert row.lang_pred == "de" and sum(row.probabilities.values()) == pytest.approx(1)
    assert row.byte_share == pytest.approx(
        len(german.encode()) / len((english + german).encode()), abs=0.02
    )


def test_pooled_chunks_match_single_pass_inference(model):
    mixed = " ".join(
        generate_text(seed, 40, lang) for seed, lang in enumerate([*SYLLABLES] * 7)
    ).encode()
    texts = [mixed[:size] for size in (1, 70, 1024, 1025, 1089, 2048, len(mixed))]
    expected = [
        gru.probabilities(model.network, np.array([list(text)])).mean(axis=(1, 2))
        for text in texts
    ]
    assert model.pooled(texts)[0] == pytest.approx(np.array(expected), abs=1e-3)


def test_spans_split_at_language_boundaries(spark, model):
    langs = ["fr", "en", "de", "fr"]
    segments = [
        generate_text(seed, 300, lang) + " "
        for seed, lang in enumerate(langs, start=1000)
    ]
    [row] = detect_language_spans(
        documents(spark, ["".join(segments)]), model
    ).collect()
    assert [span.lang for span in row.spans] == langs
    assert [span.end for span in row.spans] == pytest.approx(
        np.cumsum(list(map(len, segments))), abs=20
    )


def test_spans_cover_every_text_without_gaps(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    for text, row in zip(
        EDGE_CASE_TEXTS,
        collect_sorted_by_id(detect_language_spans(docs, model)),
        strict=True,
    ):
        assert "".join(text[span.start : span.end] for span in row.spans) == (
            text or ""
        )
        assert all(
            (span.lang == "und") == (not any(map(str.isalpha, text)))
            for span in row.spans
        )
    assert detect_language_spans(docs.limit(0), model).isEmpty()


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/trained.json")
    loaded = LanguageModel.load(spark, f"{tmp_path}/trained.json")
    assert loaded.languages == model.languages and all(
        map(np.array_equal, loaded.network, model.network)
    )
    LanguageModel((), None).save(spark, f"{tmp_path}/untrained.json")
    assert LanguageModel.load(spark, f"{tmp_path}/untrained.json") == LanguageModel(
        (), None
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + ½ = ?", "é"]
    assert model.languages == tuple(sorted(SYLLABLES))
    for text, row in zip(
        texts,
        collect_sorted_by_id(identify_languages(documents(spark, texts), model)),
        strict=True,
    ):
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, text or "")))
        )


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(7), sample_rows=90, steps=60)
    assert all(map(np.array_equal, retrained.network, model.network))


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = documents(spark, [generate_text(1)], langs=[None])
    assert (
        identify_languages(docs, train_language_model(docs)).first().lang_pred == "und"
    )

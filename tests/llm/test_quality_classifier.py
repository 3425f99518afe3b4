"""Tests for the quality classifier on held-out labels, plus known-answer tests of its components."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm.corpus import read_corpus
from epitally.llm.network import Network, sigmoid
from epitally.llm.quality_classifier import (
    fit_quality_model,
    is_held_out,
    quality_scores,
)
from epitally.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_word_vectors
from tests.building import make_df
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.building import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_data):
    scores = quality_scores(spark, medium_data).toPandas()
    assert sorted(scores.doc_id) == list(range(len(scores)))
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    held_out = scores[scores.held_out].merge(
        read_corpus(spark, medium_data, "labels").toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.01


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, tmp_path, tiny_data
):
    labels_df = read_corpus(spark, tiny_data, "labels")
    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_corpus(spark, tiny_data).select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, tiny_data)
    )


def test_words_with_same_context_have_same_vector(spark):
    texts = [
        "we like cats very much",
        "we like dogs very much",
        "add some salt and stir",
    ]
    vectors = learn_word_vectors(documents(spark, enumerate(texts)).coalesce(1))
    cats, dogs, salt = pool_word_vectors(pa.array(["cats", "dogs", "salt"]), vectors)
    assert (cats == dogs).all() and np.linalg.norm(cats - salt) > 0.5

    # This text is long enough to be pooled in multiple chunks.
    (pooled,) = pool_word_vectors(pa.array(["cats salt " * 10_000]), vectors)
    assert pooled[:DIMENSIONS] == pytest.approx(
        (cats + salt)[:DIMENSIONS] / 2, abs=1e-3
    )
    assert pooled[DIMENSIONS:-1] == pytest.approx(
        np.abs(cats - salt)[:DIMENSIONS], abs=1e-3
    )


def test_network_learns_nonlinear_rule_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12_000, 2))
    true_probs = sigmoid(3 * features[:, 0] * features[:, 1])
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    network = Network.fit(features[:8000], labels[:8000], hidden=32, seed=0)
    overconfident = replace(
        network,
        output_weights=3 * network.output_weights,
        output_bias=3 * network.output_bias,
    )
    calibrated = overconfident.calibrated(features[8000:], labels[8000:])
    assert calibrated.temperature == pytest.approx(3, rel=0.2)
    assert np.abs(calibrated.probabilities(features) - true_probs).mean() < 0.03


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).coalesce(2)
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(5, 1), (5, 0), (6, 1), (1, 0), (None, 1), (4, None), (77, 1)],
    )
    scores = to_sorted_tuples(
        fit_quality_model(docs_df, labels_df, max_examples=3).score(docs_df)
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (1, 2, 3)}) == 1


def test_score_defaults_to_one_half_without_training_examples(spark):
    model = fit_quality_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert not to_sorted_tuples(model.score(documents(spark, [])))
    assert to_sorted_tuples(
        model.score(documents(spark, [(1, make_random_text(1, 9))]))
    ) == [(1, 0.5)]

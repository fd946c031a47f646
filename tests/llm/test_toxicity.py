"""Tests for toxicity features and held-out accuracy. The toxic examples are synthetic."""

import os

import numpy as np
import pytest

from candlemill.llm import queries
from candlemill.llm.kernels import toxic_signals
from candlemill.llm.toxicity import TrainingSettings, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    make_documents,
    make_df,
    generate_text,
    with_clashing_columns,
)


def features(text: str, lexicon=None) -> dict[str, float]:
    values = toxic_signals.features(text, toxic_signals.Lexicon(lexicon or {}))
    return dict(zip(toxic_signals.FEATURES, values, strict=True))


def test_normalizes_and_counts_obfuscated_words():
    assert toxic_signals.read(
        "You 1d10t, m.o.r.o.n; f**k! In 2024 it's well-known."
    ) == (
        ["you", "idiot", "moron", "f", "k", "in", "it", "s", "well", "known"],
        3,
    )


def test_computes_expected_feature_values():
    actual = features("YOU are a $tupid grumbler!!", {"grumb*": 0.6})
    assert (
        actual["seed_density"]
        == actual["capitals_rate"]
        == actual["obfuscation_rate"]
        == 1 / 5
    )
    assert (
        actual["lexicon_weight"],
        actual["strong_hits"],
        actual["exclamation_rate"],
    ) == (1.6, 1, 2 / 5)
    assert (actual["second_person_proximity"], actual["hits_near_second_person"]) == (
        1 / 4,
        2,
    )
    assert set(features("").values()) == {0}


def test_word_weight_is_max_of_matching_stems():
    lexicon = toxic_signals.Lexicon({"gru*": 0.5, "grumble*": 0.9, "ox": 0.6})
    weights = lexicon.weigh(
        ["gr", "gru", "grumbl", "grumbler", "ox", "oxen", "idiot", "idiom"]
    )
    assert weights == {
        "gru": 0.5,
        "grumbl": 0.5,
        "grumbler": 0.9,
        "ox": 0.6,
        "idiot": 1.0,
    }


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on texts whose toxic words are not in the seed lexicon. One toxic text has many near-duplicates."""
    texts = [
        generate_text(n, 40) + (" snarglefoot snarglepuss" if n % 4 == 0 else "")
        for n in range(300)
    ]
    texts += [f"{generate_text(0, 200)} snarglefoot teapot {n}" for n in range(100)]
    texts += [f"{generate_text(-n)} teapot" for n in range(1, 9)]
    texts += [
        f"{generate_text(500 + n, 40)} snarglefoot snarglepuss bystander"
        for n in range(4)
    ]
    labels = [(n, 1, int("snargle" in text)) for n, text in enumerate(texts)]
    labels = make_df(
        spark, "labels", [*labels, (0, 1, 0), (1, 1, None), (2, 1, 7), (None, 1, 1)]
    )
    corpus_df = with_clashing_columns(make_documents(spark, texts))
    return fit_toxicity(
        corpus_df, with_clashing_columns(labels), TrainingSettings(n_trees=5)
    )


def test_lexicon_learns_toxic_words_but_not_co_occurring_words(model):
    assert {"snarglefoot", "snarg*", "snargle*"} <= set(model.lexicon)
    assert not {"teapot", "bystander"} & set(model.lexicon)


def test_unseen_document_scores_depend_only_on_full_text(spark, model):
    toxic_suffix = " snarglefoot snarglehead"
    texts = [
        None,
        "",
        generate_text(900),
        generate_text(901) + toxic_suffix,
        generate_text(901) + toxic_suffix,
        "fine " * 200_000 + toxic_suffix,
    ]
    rows = sorted(
        score_toxicity(
            with_clashing_columns(make_documents(spark, texts)), model
        ).collect()
    )
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 1, 1]
    assert all(0 <= row.score <= 1 and row.features == "mine" for row in rows)
    assert (rows[0].score, rows[3].score) == (rows[1].score, rows[4].score)


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.0), ([(0, 1, 0), (1, 1, 0)], 0.0), ([(0, 1, 1), (1, 1, 1)], 1.0)],
)
def test_fewer_than_two_classes_yields_constant_score(spark, labels, score):
    corpus_df = make_documents(spark, [generate_text(0), generate_text(1), None])
    scored_df = score_toxicity(
        corpus_df, fit_toxicity(corpus_df, make_df(spark, "labels", labels))
    )
    assert [row.score for row in scored_df.collect()] == [score] * 3


def test_held_out_scores_are_accurate_and_calibrated(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    score, predicted, toxic = np.array(
        scored_df.where("held_out").select("score", "predicted", "toxic").collect()
    ).T
    assert len(toxic) > 500
    assert predicted[toxic == 1].mean() > 0.9
    assert toxic[predicted == 1].mean() > 0.9
    assert abs(score.mean() - toxic.mean()) < 0.02

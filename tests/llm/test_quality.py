import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.arrays import counts_to_offsets
from kerbline.llm.quality import (
    fit_linear_svm,
    fit_quality_model,
    extract_ngram_features,
    log_count_ratios,
    score_quality,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_junk_text,
    generate_prose,
    make_df,
    values,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# Junk documents often include a few ordinary words, as they do in real web data.
TEXTS = [
    (
        f"{generate_prose(n, n % 20)} {generate_junk_text(n)}"
        if n % 4 == 0
        else generate_prose(n)
    )
    for n in range(120)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(120)]


def make_labels_df(spark, records):
    return make_df(spark, "doc_id long, quality int", records)


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        make_documents_df(spark, TEXTS), make_labels_df(spark, LABELS)
    )


def test_log_count_ratios_match_hand_computed_values():
    rows = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    positive_freqs = np.array([3, 2, 1]) / 6
    negative_freqs = np.array([1, 2, 2]) / 5
    ratios = log_count_ratios(rows, np.array([1, 1, 0]))
    assert ratios[:4] == pytest.approx(
        [*np.log(positive_freqs / negative_freqs), 0], rel=1e-5
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(3)
    indicators = rng.random((60, 12)) < 0.4
    labels = (indicators[:, :3].sum(axis=1) + rng.normal(0, 0.6, 60) > 1).astype(int)
    rows = [np.flatnonzero(row) for row in indicators]
    svm = fit_linear_svm(rows, labels, cost=1.0)
    margins = svm.margins(
        np.concatenate(rows), counts_to_offsets(indicators.sum(axis=1))
    )
    hinge_loss = np.maximum(1 - (2 * labels - 1) * margins, 0).sum()
    loss = hinge_loss + (svm.weights @ svm.weights + svm.bias**2) / 2

    # Any feasible dual point gives a lower bound on the loss. Find one by projected gradient ascent.
    scaled = indicators * svm.ratios[:12]
    normalized = scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12
    )
    signed = np.column_stack([normalized, np.ones(60)]) * (2 * labels - 1)[:, None]
    kernel, dual = signed @ signed.T, np.zeros(60)
    for _ in range(20_000):
        dual = np.clip(dual + (1 - kernel @ dual) / 120, 0, 1)
    assert loss == pytest.approx(dual.sum() - dual @ kernel @ dual / 2, rel=0.01)


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["one two", "", "two three two three two", "one two", " "]
    features, offsets = extract_ngram_features(pa.array(texts))
    for text, batched_features in zip(
        texts, np.split(features, offsets[1:-1]), strict=True
    ):
        assert (
            batched_features.tolist()
            == extract_ngram_features(pa.array([text]))[0].tolist()
        )


def test_classifies_unseen_texts(spark, model):
    good_texts = [
        generate_prose(n, n_words) for n in range(500, 510) for n_words in (20, 300)
    ]
    junk_texts = [
        *(generate_junk_text(n) for n in range(500, 521)),
        f"{generate_prose(1, 10)} {generate_junk_text(600) * 2000}",
    ]
    scores = values(
        score_quality(make_documents_df(spark, good_texts + junk_texts), model), "score"
    )
    assert min(scores[: len(good_texts)]) > 0.7 and max(scores[len(good_texts) :]) < 0.3


def test_scores_edge_case_texts(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "score"
    )
    scores = values(score_quality(docs_df, model), "score")
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[:3])) == 1
    assert_rows_equal(score_quality(docs_df.limit(0), model), [])


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, model
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "label", "features"
    )
    noisy_labels_df = make_labels_df(
        spark, [*LABELS * 2, (None, 1), (5, None), (6, 7), (999, 0), (0, 1)]
    )
    refitted = fit_quality_model(docs_df.union(docs_df).repartition(5), noisy_labels_df)
    assert (
        np.array_equal(refitted.weights, model.weights)
        and refitted.slope == model.slope
    )


@pytest.mark.parametrize(
    ("bounds", "score"), [({"max_rows": 8}, 9 / 10), ({"max_indicators": 1}, 1 / 2)]
)
def test_single_class_score_depends_on_capped_sample_size(spark, bounds, score):
    positive_labels_df = make_labels_df(spark, ((n, 1) for n in range(120)))
    fitted = fit_quality_model(
        make_documents_df(spark, TEXTS), positive_labels_df, **bounds
    )
    assert fitted.scores(pa.array([generate_junk_text(1), ""]))[0] == pytest.approx(
        [score] * 2
    )

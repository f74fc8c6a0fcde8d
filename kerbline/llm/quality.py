"""Text quality classifier: a linear SVM on naive Bayes features (NBSVM).

Binary n-gram features are scaled by their log-count ratio between classes (Wang and Manning, 2012),
and the hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008). Platt scaling on
cross-validated margins (Platt, 1999) converts a margin to the probability of high quality.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from kerbline.llm.arrays import (
    factorize,
    mix_hashes,
    offsets_to_segment_ids,
    segment_sums,
    hash_buckets,
    sorted_distinct,
    is_run_start,
    to_list_array,
    rolling_hashes,
)
from kerbline.llm.frames import sample_by_hash, quoted_col, with_text_udf_columns
from kerbline.llm.text import TokenizedTexts, split_words
from kerbline.storage import materialize

MIN_QUALITY_SCORE = 0.3
_FEATURE_BITS = 20
_N_FEATURES = 1 << _FEATURE_BITS
_N_FOLDS = 4
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, plus the bias and Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the SVM margin of each text, L2-normalising its scaled features first."""
        scaled = self.ratios[features]
        norms = np.sqrt(segment_sums(scaled * scaled, offsets))
        dot_products = segment_sums(scaled * self.weights[features], offsets)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the probability of label 1 for each text as a single output column."""
        return [
            _sigmoid(
                self.slope * self.margins(*extract_ngram_features(texts))
                + self.intercept
            )
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_indicators: int = 16_000_000,
    cost: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on the full text of a sample of the documents labelled 0 or 1 in ``labels``.

    Documents are sampled by ID hash, up to ``max_rows`` documents or ``max_indicators`` total
    n-grams (four bytes each). Other label values, null IDs and labels with no matching document are
    ignored. Conflicting labels resolve to 0, and documents are deduplicated by ID. With only one
    class or no labels, every text is scored with the smoothed prior of label 1.
    """
    texts_df = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    valid_labels_df = (
        labels.select(
            quoted_col(id_col).alias("id"),
            quoted_col(label_col).cast("int").alias("label"),
        )
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts_df, "id", "left_semi")
    )
    id_hash = xxhash64("id")
    sample_df = broadcast(
        sample_by_hash(materialize(valid_labels_df), id_hash, max_rows)
    )
    train_df = (
        texts_df.join(sample_df, "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    train_df = with_text_udf_columns(
        train_df,
        "text",
        "features array<int>",
        lambda block: [to_list_array(*extract_ngram_features(block))],
    )
    train_df = materialize(train_df.select("id", "label", "features"))
    running_total = F.sum(size("features")).over(Window.orderBy(id_hash, "id"))
    within_limit_df = train_df.select("id", running_total.alias("so_far")).filter(
        col("so_far") <= max_indicators
    )
    table = train_df.join(broadcast(within_limit_df), "id", "left_semi").toArrow()
    order = pc.sort_indices(table["id"]).to_numpy()
    feature_rows = [table["features"][i].values.to_numpy() for i in order]
    return fit_calibrated_svm(feature_rows, table["label"].to_numpy()[order], cost)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability (0 to 1) that the full text has label 1.

    The score depends only on the text. Null, empty and blank texts have no n-grams, so they all
    get the same score.
    """
    return with_text_udf_columns(docs, text_col, "score double", model.scores)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashed n-grams as a flat array with per-text offsets.

    Features are word 1- and 2-grams and word shape 1- to 3-grams. Shapes generalise to words and
    languages that are missing from the training sample.
    """
    words = split_words(texts)
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.bounds)
    key_arrays = []
    for token_hashes, max_n in (
        (hashes, 2),
        (_hash_word_shapes(words, hashes, text_ids), 3),
    ):
        for n in range(1, max_n + 1):
            features = hash_buckets(rolling_hashes(token_hashes, n), _FEATURE_BITS)
            end_text_ids = text_ids[n - 1 :]
            key_arrays.append(
                (end_text_ids << _FEATURE_BITS | features)[
                    end_text_ids == text_ids[: len(end_text_ids)]
                ]
            )
    keys = sorted_distinct(np.concatenate(key_arrays))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (keys & (_N_FEATURES - 1)).astype(np.int32), offsets


def _hash_word_shapes(
    words: TokenizedTexts, hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Hash each word's casing, trailing punctuation and repetition within its text."""
    last_chars = pc.utf8_slice_codeunits(words.distinct, -1)
    punctuation = pc.if_else(
        pc.utf8_is_alnum(last_chars), "", last_chars
    ).dictionary_encode()
    shapes = TokenizedTexts(
        punctuation.dictionary, punctuation.indices.to_numpy(), words.bounds
    ).hashes()
    for predicate in (
        pc.utf8_is_alpha,
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
    ):
        shapes = 3 * shapes + predicate(words.distinct).to_numpy(zero_copy_only=False)
    salted_hashes = mix_hashes(hashes + text_ids.view(np.uint64))
    ends_repeated_trigram = np.zeros(len(hashes), bool)
    trigram_codes = factorize(rolling_hashes(salted_hashes, 3))[1]
    ends_repeated_trigram[2:] = ~is_run_start(np.maximum.accumulate(trigram_codes))
    return mix_hashes(
        3 * (3 * shapes[words.codes] + is_run_start(salted_hashes))
        + ends_repeated_trigram
    )


def fit_calibrated_svm(
    feature_rows: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit the SVM on sparse binary features and calibrate it on out-of-fold margins."""
    folds = np.argsort(np.argsort(labels, kind="stable")) % _N_FOLDS
    margins = np.zeros(len(feature_rows))
    if min(np.bincount(labels, minlength=2)) > 0:
        for fold in range(_N_FOLDS):
            train_idx = np.flatnonzero(folds != fold)
            if len(set(labels[train_idx])) < 2:
                train_idx = np.arange(len(feature_rows))
            model = fit_linear_svm(
                [feature_rows[i] for i in train_idx], labels[train_idx], cost
            )
            for i in np.flatnonzero(folds == fold):
                (margins[i],) = model.margins(
                    feature_rows[i], np.array([0, len(feature_rows[i])])
                )
    slope, intercept = _fit_sigmoid(margins, labels)
    return replace(
        fit_linear_svm(feature_rows, labels, cost), slope=slope, intercept=intercept
    )


def log_count_ratios(
    feature_rows: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return each n-gram's add-one smoothed log-count ratio of label 1 to label 0 (0 if unseen)."""
    counts = np.zeros((2, _N_FEATURES), np.float32)
    for features, label in zip(feature_rows, labels, strict=True):
        counts[label][features] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + 1
    neg_probs, pos_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(_N_FEATURES, np.float32)
    ratios[seen] = np.log(pos_probs / neg_probs)
    return ratios


def fit_linear_svm(
    feature_rows: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Minimise ``0.5 * ||w||^2 + cost * hinge_loss`` by dual coordinate descent.

    Each step sets one row's dual variable to its optimum in ``[0, cost]``. Between full passes,
    only the active set (rows with a positive dual variable) is updated.
    """
    ratios = log_count_ratios(feature_rows, labels)
    weights = np.zeros(_N_FEATURES, np.float32)
    bias = 0.0
    alphas = np.zeros(len(feature_rows))
    rng = np.random.default_rng(0)
    all_indices = np.arange(len(feature_rows))
    active_set = all_indices
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(active_set).tolist():
            features = feature_rows[i].astype(np.intp)
            sign = 2.0 * int(labels[i]) - 1
            values = ratios[features]
            norm = float(np.sqrt(values @ values))
            values /= norm or 1
            gradient = sign * (float(values @ weights[features]) + bias) - 1
            curvature = 2.0 if norm else 1.0
            old_alpha = float(alphas[i])
            if step := min(max(old_alpha - gradient / curvature, 0), cost) - old_alpha:
                alphas[i] += step
                weights[features] += step * sign * values
                bias += step * sign
                max_step = max(max_step, abs(step) * curvature)
        converged = max_step < _TOLERANCE
        if converged and len(active_set) == len(feature_rows):
            break
        active_set = all_indices if converged else np.flatnonzero(alphas)
    return QualityModel(ratios, weights, bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Label smoothing keeps it finite on separable data."""
    n_neg, n_pos = np.bincount(labels, minlength=2)
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(design_matrix @ params)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        params += step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])

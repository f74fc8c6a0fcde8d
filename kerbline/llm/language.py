"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

N-gram counts, continuation counts and discounts are computed in Spark over all labelled texts.
Only the fitted models, which are bounded in size, are collected and sent to the scoring tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    left,
    length,
    lit,
    log2,
    lpad,
    substring,
    when,
    xxhash64,
)

from kerbline.errors import InputError
from kerbline.llm.arrays import (
    HASH_BASE,
    factorize,
    lookup_sorted,
    segment_sums,
    rolling_hashes,
)
from kerbline.llm.frames import (
    quoted_col,
    iter_text_slices,
    sanitize_text,
    with_text_udf_columns,
)
from kerbline.llm.text import SPACE, code_points, normalize_texts, is_letter_or_mark
from kerbline.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16
_MAX_CALIBRATION_FRACTION = 0.125
_MIN_CALIBRATION_ROWS = 10
# Above roughly this text length, cross-entropy varies more with topic than with sampling noise.
_STABLE_ENTROPY_CHARS = 400


@dataclass(frozen=True)
class CharNgramModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights for one language.

    ``grams`` and ``contexts`` are sorted hash arrays that cover all n-gram orders.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and their calibration parameters, estimated on held-out texts."""

    order: int
    models: dict[str, CharNgramModel]
    usual_entropy: dict[str, float] = field(default_factory=dict)
    surprise_limit: float = np.inf
    sharpness: float = 1.0

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the probability of each n-gram's last character given its prefix."""
        hashes_by_order = [
            (
                factorize(_row_hashes(ngrams[:, start:])),
                factorize(_row_hashes(ngrams[:, start:-1])),
            )
            for start in reversed(range(self.order))
        ]
        for model in self.models.values():
            probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
            for (suffixes, suffix_codes), (contexts, context_codes) in hashes_by_order:
                probs *= lookup_sorted(model.contexts, model.backoffs, contexts, 1.0)[
                    context_codes
                ]
                probs += lookup_sorted(model.grams, model.shares, suffixes, 0.0)[
                    suffix_codes
                ]
            yield probs

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text and language, and each text's length."""
        ngrams, codes, offsets = _extract_char_ngrams(texts, self.order)
        lengths = np.maximum(np.diff(offsets), 1)
        bits = [
            segment_sums(-np.log2(probs)[codes], offsets)
            for probs in self.probabilities(ngrams)
        ]
        return np.column_stack(bits) / lengths[:, None], lengths

    def identify(self, texts: pa.Array) -> list:
        """Compute the output columns of :func:`identify_language` for a batch of texts."""
        if not self.models:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        entropies, lengths = self.cross_entropies(texts)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        baseline = np.array(
            [self.usual_entropy.get(lang, 0.0) for lang in self.models]
        )[best_idx]
        is_blank = np.array(
            [not any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        return [
            np.where(
                is_blank, UNDETERMINED, np.array(list(self.models), object)[best_idx]
            ),
            np.where(
                is_blank,
                0.0,
                _posteriors(entropies, lengths, self.sharpness).max(axis=1),
            ),
            pa.array(min_entropy, mask=is_blank),
            is_blank
            | (
                _normalize_excess_entropy(min_entropy - baseline, lengths)
                > self.surprise_limit
            ),
        ]


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    calibration_rows: int = 4000,
    rejection_rate: float = 0.01,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModels:
    """Fit one character n-gram model of the given ``order`` per language on all labelled rows.

    Texts are normalized to lowercase letters with one space after each word, so texts without
    letters contribute nothing. Duplicate rows are counted each time. ``max_grams`` is split evenly
    across languages. If a language exceeds its budget, its rarest n-grams are pruned and their
    probability mass goes to lower-order n-grams.

    Up to ``calibration_rows`` texts are also scored by trial models fitted without them. The
    results calibrate the confidence scores and set a cross-entropy threshold that rejects about
    ``rejection_rate`` of the texts in known languages. With fewer than ten calibration texts, only
    blank texts are rejected.
    """
    labelled_df = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).filter(col("lang").isNotNull())
    n_rows, n_languages = labelled_df.agg(count("*"), count_distinct("lang")).first()
    if n_languages > MAX_LANGUAGES:
        raise InputError(
            f"{lang_col} has {n_languages} values; at most {MAX_LANGUAGES} fit"
        )
    # Split on the text hash so that duplicates cannot leak between training and calibration.
    holdout_fraction = min(_MAX_CALIBRATION_FRACTION, calibration_rows / max(n_rows, 1))
    labelled_df = labelled_df.withColumn(
        "reserved", xxhash64("text") / 2.0**64 + 0.5 < holdout_fraction
    )
    batch_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, order),
        "lang string, reserved boolean, gram string, n long",
    )
    trial_flags = when(col("reserved"), lit([False])).otherwise(lit([False, True]))
    counts = batch_counts_df.withColumn("trial", explode(trial_flags)).groupBy(
        "trial", "lang", "gram"
    )
    counts = materialize(counts.agg(F.sum("n").alias("n")))
    probs_df = materialize(
        _compute_discounted_probs(counts, order, max_grams // max(n_languages, 1))
    )
    final_models, trial_models = (
        _collect_models(probs_df.filter(col("trial") == is_trial), order)
        for is_trial in (False, True)
    )
    holdout_df = labelled_df.filter(
        col("reserved") & col("lang").isin(*trial_models.models)
    )
    return _calibrate_models(
        final_models, trial_models, holdout_df, calibration_rows, rejection_rate
    )


def identify_language(
    docs: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` columns.

    Each row is scored independently on its full text. ``lang_pred`` is the language with the lowest
    cross-entropy in bits per character, with ties broken by name. ``score`` is its calibrated
    probability among the known languages. ``rejected`` flags texts that fit worse than is typical
    for that language, as text in an unknown language would. Null texts and texts without letters
    are labelled ``und`` and rejected with score 0, as is every text if no model was fitted.
    """
    output_schema = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return with_text_udf_columns(docs, text_col, output_schema, models.identify)


def _row_hashes(codepoints: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(codepoints), np.uint64)
    for column in codepoints.T:
        hashes = hashes * HASH_BASE + column
    return hashes


def _extract_char_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-gram rows, the row index ending at each character, and text offsets."""
    codepoints, offsets, _, _ = normalize_texts(texts, is_letter_or_mark)
    pad_positions = np.repeat(offsets[:-1], order - 1)
    padded = np.insert(codepoints, pad_positions, SPACE)
    starts = np.flatnonzero(
        np.insert(np.ones(len(codepoints), bool), pad_positions, False)[order - 1 :]
    )
    unique_hashes, codes = factorize(rolling_hashes(padded, order)[starts])
    unique_starts = np.empty(len(unique_hashes), np.intp)
    unique_starts[codes] = starts
    return padded[unique_starts[:, None] + np.arange(order)], codes, offsets


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the n-gram counts of each batch, grouped by language and holdout flag."""
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "reserved"], use_threads=False)
            .aggregate([])
        )
        for lang, is_holdout in zip(groups["lang"], groups["reserved"], strict=True):
            in_group = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["reserved"], is_holdout)
            )
            texts = batch["text"].filter(in_group)
            partial_counts = []
            for text_slice in iter_text_slices(texts):
                ngrams, codes, _ = _extract_char_ngrams(texts[text_slice], order)
                ngram_strings = pa.array(ngrams.view(f"<U{order}").ravel(), pa.string())
                partial_counts.append(
                    pa.table({"gram": ngram_strings, "n": np.bincount(codes)})
                )
            counts = pa.concat_tables(partial_counts).group_by(
                "gram", use_threads=False
            )
            counts = counts.aggregate([("n", "sum")])
            key_columns = [
                pa.repeat(value, len(counts)) for value in (lang, is_holdout)
            ]
            columns = [*key_columns, counts["gram"], counts["n_sum"]]
            yield from pa.table(columns, ["lang", "reserved", "gram", "n"]).to_batches()


def _compute_discounted_probs(
    counts_df: DataFrame, order: int, max_grams: int
) -> DataFrame:
    """Compute each n-gram's discounted probability, ``(count - discount) / context total``.

    Lower-order n-grams use continuation counts: the number of distinct preceding characters. At
    most ``max_grams`` rows are kept per model. Each window partition covers one context or one
    histogram, so it stays small regardless of corpus size.
    """
    model_keys = ["trial", "lang"]
    order_keys = [*model_keys, "length"]
    suffixes = array(*(substring("gram", start, order) for start in range(1, order)))
    continuations_df = (
        counts_df.select(
            *model_keys, explode(suffixes.cast("array<string>")).alias("longer")
        )
        .groupBy(*model_keys, substring("longer", 2, order).alias("gram"))
        .agg(count_distinct("longer").alias("n"))
    )
    ngrams_df = counts_df.unionByName(continuations_df).withColumns(
        {"length": length("gram"), "size_class": floor(4 * log2("n"))}
    )
    ngrams_df = materialize(ngrams_df)

    # Buckets 0 and 4 contain exactly the n-grams with counts 1 and 2. Add-one smoothing keeps the
    # discount below 1.
    def count_in_bucket(bucket: int):
        bucket_count = when(col("size_class") == bucket, col("count")).otherwise(0)
        return F.sum(bucket_count).over(Window.partitionBy(*order_keys)) + 1

    frequency_window = Window.partitionBy(*model_keys).orderBy(
        desc("size_class"), "length"
    )
    retained_buckets_df = (
        ngrams_df.groupBy(*order_keys, "size_class")
        .count()
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .withColumn(
            "discount",
            count_in_bucket(0) / (count_in_bucket(0) + 2 * count_in_bucket(4)),
        )
        .filter(col("so_far") <= max_grams)
    )
    context_window = Window.partitionBy(*model_keys, left("gram", col("length") - 1))
    return (
        ngrams_df.withColumn("total", F.sum("n").over(context_window))
        .join(broadcast(retained_buckets_df), [*order_keys, "size_class"])
        .select(*model_keys, "gram", expr("(n - discount) / total").alias("share"))
    )


def _collect_models(probs_df: DataFrame, order: int) -> LanguageModels:
    table = probs_df.select(
        "lang", lpad("gram", order, "\0").alias("gram"), "share"
    ).toArrow()
    models = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        codepoints = code_points("".join(lang_table["gram"].to_numpy())).reshape(
            -1, order
        )
        ngram_hashes = _row_hashes(codepoints)
        sort_idx = np.argsort(ngram_hashes)
        ngram_probs = lang_table["share"].to_numpy()[sort_idx]
        contexts, context_codes = np.unique(
            _row_hashes(codepoints[sort_idx, :-1]), return_inverse=True
        )
        backoffs = 1 - np.bincount(context_codes, ngram_probs)
        backoffs = np.maximum(backoffs, np.finfo(float).eps)
        models[lang] = CharNgramModel(
            ngram_hashes[sort_idx], ngram_probs, contexts, backoffs
        )
    return LanguageModels(order, models)


def _normalize_excess_entropy(
    excess_entropy: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Scale cross-entropy above the baseline to account for the higher variance of short texts."""
    return excess_entropy / np.sqrt(1 / lengths + 1 / _STABLE_ENTROPY_CHARS)


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    entropy_gaps = entropies - entropies.min(axis=1, keepdims=True)
    weights = np.exp(-sharpness * np.sqrt(lengths)[:, None] * entropy_gaps)
    return weights / weights.sum(axis=1, keepdims=True)


def _calibrate_models(
    final_models: LanguageModels,
    trial_models: LanguageModels,
    holdout_df: DataFrame,
    max_rows: int,
    rejection_rate: float,
) -> LanguageModels:
    """Return ``final_models`` with confidence and rejection threshold calibrated on held-out texts.

    The texts are scored with ``trial_models``, which were fitted without them.
    """

    def score_batch(texts: pa.Array) -> list:
        entropies, lengths = trial_models.cross_entropies(texts)
        return [list(entropies), lengths]

    output_schema = "entropies array<double>, length long"
    scored_df = with_text_udf_columns(
        holdout_df.distinct(), "text", output_schema, score_batch
    )
    scored_df = scored_df.filter("length > 1").withColumn("text", xxhash64("text"))
    rows = scored_df.orderBy("text", "lang").limit(max_rows).collect()
    if len(rows) < _MIN_CALIBRATION_ROWS:
        return final_models
    entropies = np.array([row.entropies for row in rows])
    lengths = np.array([row.length for row in rows])
    labels = np.array([row.lang for row in rows], object)
    label_mask = labels[:, None] == np.array(list(trial_models.models), object)
    label_entropies = entropies[label_mask]
    baselines = {
        lang: float(
            np.median(
                label_entropies[labels == lang] if lang in labels else label_entropies
            )
        )
        for lang in final_models.models
    }
    outlier_scores = _normalize_excess_entropy(
        label_entropies - np.array([baselines[lang] for lang in labels]), lengths
    )

    # Smooth the labels with one pseudo-observation so an error-free sample cannot imply certainty.
    targets = (len(rows) * label_mask + 1 / label_mask.shape[1]) / (len(rows) + 1)

    def log_loss(sharpness: float) -> float:
        probs = _posteriors(entropies, lengths, sharpness)
        return -(targets * np.log(probs + np.finfo(float).tiny)).sum()

    return replace(
        final_models,
        usual_entropy=baselines,
        surprise_limit=float(
            np.quantile(outlier_scores, 1 - rejection_rate, method="higher")
        ),
        sharpness=float(min(np.geomspace(0.01, 5, 40), key=log_loss)),
    )

"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy, in bits per character. Texts that no model
fits well, such as unknown languages and noise, are rejected. Only letters are scored, after lowercasing.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    explode,
    left,
    length,
    lit,
    median,
    percentile,
    right,
    sqrt,
    substring,
)

from tillsift.llm.arrays import (
    SPACE,
    normalize_letters,
    generate_odd_multipliers,
    concat_ranges,
    iter_text_slices,
)
from tillsift.llm.corpus import sample_by_label, doc_id, sanitized_text

NGRAM_ORDER = 5
UNDETERMINED = "und"
MAX_MODEL_NGRAMS = 5_000_000
PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, cross_entropy double"
)

_ALPHABET_SIZE = 1 << 17
_SEGMENT_CHARS = 48
_CALIBRATION_INTERVAL = 5
_SLICE_BYTES = 1 << 20

# Sorted string hashes and their corresponding values.
HashTable = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram models and their cross-entropy rejection thresholds.

    For each language, `tables` holds the discounted probability of every observed n-gram and the backoff
    weight of every context. `limits` holds the thresholds in bits per character. For a text of n characters,
    the threshold is raised by `spread / sqrt(n)`, since short texts have higher variance.
    """

    languages: tuple[str, ...]
    tables: Broadcast
    limits: np.ndarray
    spread: float = 0.0

    def identify(self, text: Column) -> Column:
        """Predict the language of a non-null text column as a `PREDICTION_SCHEMA` struct."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._verdicts(texts[rows])
                    for rows in iter_text_slices(texts, _SLICE_BYTES)
                ]
            )

        return arrow_udf(predict_batch, PREDICTION_SCHEMA).asNondeterministic()(text)

    def cross_entropies(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's per-language cross-entropies, mixed-language cross-entropy and length.

        Cross-entropies are in bits per character. The mixed-language value uses the best model for each segment.
        """
        ngrams, codes, offsets = _extract_distinct_ngrams(texts)
        lengths = np.diff(offsets)
        segment_counts = -(-lengths // _SEGMENT_CHARS)
        segment_to_text = np.repeat(np.arange(len(texts)), segment_counts)
        starts = offsets[segment_to_text] + _SEGMENT_CHARS * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        bits = [
            np.add.reduceat(surprisal[codes], starts)
            for surprisal in _compute_surprisal(ngrams, self.tables.value)
        ]
        total_bits = [
            np.bincount(segment_to_text, row, len(texts))
            for row in [*bits, np.min(bits, axis=0)]
        ]
        entropies = np.array(total_bits) / np.maximum(lengths, 1)
        return entropies[:-1].T, entropies[-1], np.maximum(lengths, 1)

    def _verdicts(self, column: pa.Array) -> pa.StructArray:
        texts = column.to_pylist()
        has_no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
        if self.languages:
            entropies, mixed_entropy, lengths = self.cross_entropies(texts)
            best_idx = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            margin = (
                self.limits[best_idx] + self.spread / np.sqrt(lengths) - mixed_entropy
            )
            posterior = 1 / np.exp2(
                (min_entropy[:, None] - entropies) * np.sqrt(lengths)[:, None]
            ).sum(axis=1)
            labels = np.array(self.languages, object)[best_idx]
            score = posterior / (1 + np.exp2(-4 * margin))
        else:
            labels, (score, margin, min_entropy) = UNDETERMINED, np.zeros(
                (3, len(texts))
            )
        fields = {
            "lang_pred": pa.array(
                np.where(has_no_letters, UNDETERMINED, labels), pa.string()
            ),
            "score": np.where(has_no_letters, 0.0, score),
            "rejected": has_no_letters | (margin < 0),
            "cross_entropy": pa.array(
                min_entropy, mask=has_no_letters | (not self.languages)
            ),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_language_model(
    examples: DataFrame,
    *,
    max_training_chars: int = 4_000_000,
    false_rejections: float = 0.001,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, skipping rows where either is missing.

    `max_training_chars` caps the training sample per language, which also bounds the size of the broadcast
    model. Every fifth sampled text is held out to calibrate the thresholds to a false rejection rate of at
    most about `false_rejections`. A language with fewer than five texts rejects nothing.
    """
    sample_df = sample_by_label(
        examples, col("lang").cast("string"), max_training_chars
    )
    is_held_out = col("place") % _CALIBRATION_INTERVAL == 0
    counts_df = sample_df.where(~is_held_out).mapInArrow(
        _count_ngrams, "label string, gram string, n long"
    )
    ngrams = _kneser_ney(counts_df.groupBy("label", "gram").agg(F.sum("n").alias("n")))
    ngrams = ngrams.limit(MAX_MODEL_NGRAMS + 1).toArrow()
    if len(ngrams) > MAX_MODEL_NGRAMS:
        raise ValueError(
            f"The models have over {MAX_MODEL_NGRAMS} n-grams; lower max_training_chars"
        )

    languages = tuple(sorted(ngrams["label"].unique().to_pylist()))
    tables = [
        (
            _build_hash_table(group["gram"], group["share"]),
            _build_hash_table(group["context"], group["left_over"]),
        )
        for group in (
            ngrams.filter(pc.field("label") == language) for language in languages
        )
    ]
    model = LanguageModel(
        languages,
        examples.sparkSession.sparkContext.broadcast(tables),
        np.full(len(tables), np.inf),
    )
    return (
        _calibrate_thresholds(model, sample_df.where(is_held_out), false_rejections)
        if languages
        else model
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(doc_id, lang_pred, score, rejected, cross_entropy)` per row, including null and duplicate ids.

    `lang_pred` is the closest known language, even for a rejected text. `score` is the confidence from 0 to 1,
    and is below 0.5 for rejected texts. Texts that mix known languages are not rejected. Null texts and texts
    without letters are labelled `und` with score 0 and rejected. A model fitted on no data labels everything
    `und` and rejects only texts without letters. Long texts are not truncated, and ties go to the first
    language by name. Other columns are ignored, and empty input returns an empty result.
    """
    return documents.select(
        doc_id(), model.identify(sanitized_text()).alias("verdict")
    ).select("doc_id", "verdict.*")


def _extract_distinct_ngrams(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams (code point rows), the index of the one ending at each character, and text offsets."""
    code_points, offsets = normalize_letters(texts)
    padded = np.insert(code_points, np.repeat(offsets, NGRAM_ORDER - 1), SPACE)
    starts = concat_ranges(
        offsets[:-1] + (NGRAM_ORDER - 1) * np.arange(len(texts)), np.diff(offsets)
    )
    windows = sliding_window_view(padded, NGRAM_ORDER)
    codes, unique_hashes = pd.factorize(_hash_rows(windows)[starts])
    start_by_code = np.empty(len(unique_hashes), np.int64)
    start_by_code[codes] = starts
    return windows[start_by_code], codes, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], language))
            for rows in iter_text_slices(texts, _SLICE_BYTES):
                ngrams, codes, _ = _extract_distinct_ngrams(texts[rows].to_pylist())
                ngram_strings = pa.array(
                    ngrams.view(f"U{NGRAM_ORDER}").ravel(), pa.string()
                )
                label = pa.repeat(language.as_py(), len(ngrams))
                yield pa.record_batch(
                    {"label": label, "gram": ngram_strings, "n": np.bincount(codes)}
                )


def _kneser_ney(counts_df: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability and the backoff weight of its context.

    Lower orders use continuation counts: the number of distinct characters that precede the n-gram. Each
    order's discount is estimated from the number of its n-grams with counts of one and two.
    """
    suffixes = explode(
        array(*(right("gram", lit(order)) for order in range(2, NGRAM_ORDER + 1)))
    )
    suffixes_df = counts_df.select("label", suffixes.alias("gram")).distinct()
    continuations_df = suffixes_df.groupBy(
        "label", substring("gram", 2, NGRAM_ORDER).alias("gram")
    ).agg(F.count("*").alias("n"))
    ngrams_df = counts_df.unionByName(continuations_df).withColumn(
        "context", left("gram", length("gram") - 1)
    )

    order_window = Window.partitionBy("label", length("gram"))
    context_window = Window.partitionBy("label", "context")
    n1, n2 = (count_if(col("n") == count).over(order_window) + 1 for count in (1, 2))
    context_total = F.sum("n").over(context_window)
    return ngrams_df.withColumn("discount", n1 / (n1 + 2 * n2)).select(
        "label",
        "gram",
        "context",
        ((col("n") - col("discount")) / context_total).alias("share"),
        (F.sum("discount").over(context_window) / context_total).alias("left_over"),
    )


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Trailing zeros do not affect the hash."""
    hashes = np.zeros(len(code_points), np.uint64)
    for column, multiplier in zip(code_points.T, generate_odd_multipliers(NGRAM_ORDER)):
        hashes += column * multiplier
    return hashes


def _build_hash_table(strings: pa.ChunkedArray, values: pa.ChunkedArray) -> HashTable:
    code_points = (
        strings.to_numpy()
        .astype(f"U{NGRAM_ORDER}")
        .view(np.uint32)
        .reshape(-1, NGRAM_ORDER)
    )
    keys, rows = np.unique(_hash_rows(code_points), return_index=True)
    return keys, values.to_numpy()[rows].astype(np.float32)


def _look_up(
    tables: Sequence[HashTable], code_points: np.ndarray, default: float
) -> np.ndarray:
    """Look up each row in every table. Distinct hashes are searched in sorted order for cache locality."""
    unique_hashes, inverse = np.unique(_hash_rows(code_points), return_inverse=True)
    results = np.empty((len(tables), len(unique_hashes)))
    for row, (keys, values) in zip(results, tables):
        positions = np.minimum(np.searchsorted(keys, unique_hashes), len(keys) - 1)
        row[:] = np.where(keys[positions] == unique_hashes, values[positions], default)
    return results.take(inverse, axis=1)


def _compute_surprisal(
    ngrams: np.ndarray, tables: Sequence[tuple[HashTable, HashTable]]
) -> np.ndarray:
    """Compute the surprisal in bits of each n-gram's last character per language, interpolating from unigrams up."""
    (prob_tables, backoff_tables), probability = zip(*tables), 1 / _ALPHABET_SIZE
    for start in reversed(range(NGRAM_ORDER)):
        suffix = ngrams[:, start:]
        probability = (
            _look_up(prob_tables, suffix, 0.0)
            + _look_up(backoff_tables, suffix[:, :-1], 1.0) * probability
        )
    return -np.log2(probability)


def _calibrate_thresholds(
    model: LanguageModel, held_out_df: DataFrame, false_rejections: float
) -> LanguageModel:
    """Set each language's threshold midway between its median held-out and out-of-distribution cross-entropies.

    Reversed texts serve as the out-of-distribution samples: they have the same letters in the wrong order.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
                texts = batch["text"][rows].to_pylist()
                entropies, mixed_entropy, lengths = model.cross_entropies(texts)
                reversed_entropy = model.cross_entropies(
                    [text[::-1] for text in texts]
                )[1]
                yield pa.record_batch(
                    {
                        "best": entropies.argmin(axis=1),
                        "own": mixed_entropy,
                        "foreign": reversed_entropy,
                        "n": lengths,
                    }
                )

    scores_df = held_out_df.mapInArrow(
        score_batches, "best long, own double, foreign double, n long"
    ).where("n > 1")
    language_window = Window.partitionBy("best")
    excess = (col("own") - median("own").over(language_window)) * sqrt("n")
    midpoint = (median("own") + median("foreign")) / 2
    by_language = scores_df.withColumn("excess", excess).groupBy("best")
    thresholds, spread = model.limits.copy(), 0.0
    for lang_idx, threshold, lang_spread in by_language.agg(
        midpoint, percentile("excess", 1 - false_rejections)
    ).collect():
        thresholds[lang_idx], spread = threshold, max(spread, lang_spread)
    return replace(model, limits=thresholds, spread=spread)

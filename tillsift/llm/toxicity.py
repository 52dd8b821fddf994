"""Score toxicity by how much a toxic Zstandard dictionary improves compression over an ordinary one.

Toxic documents are mostly ordinary prose with a few discriminative words. Dictionaries built from each class's
most frequent content would be nearly identical, differing mostly by noise. Only the ordinary dictionary is
therefore trained on frequency, and the toxic one on discriminative words. Each window of a text is compressed
with the ordinary dictionary alone and with both combined. A window is flagged if the bytes saved reach a
calibrated threshold, and logistic regression converts a text's flags into a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    lit,
    log,
)

from tillsift.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    normalize_letters,
    to_list_array,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from tillsift.llm.corpus import (
    sample_by_label,
    doc_id,
    bloom_might_contain,
    sanitized_text,
)
from tillsift.operators.joins import skew_join
from tillsift.sources.scratch import materialize

ORDINARY_WORDS, TOXIC_WORDS = 200, 2000
WINDOW_WORDS = 8

_MAX_WORD_LENGTH = 64
_STEM_CHARS = (3, 16)
_MIN_EVIDENCE, _MIN_RATIO = 18.0, 10.0
# Ordered strictest first, so that ties in loss resolve to the strictest threshold.
_THRESHOLDS = (15, 12, 9, 6)
_PASSAGE_WINDOWS = 25
_FOLDS = 2
_RIDGE_PENALTY = 0.1
# Fast (negative) levels only replace matches. Entropy coding the literals would cost time and add noise.
_COMPRESSION_LEVEL = -1
# Zstandard stores input raw unless it compresses enough. Padding ensures it does, so every saved byte is measured.
_PADDING = bytes(32)


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, the minimum bytes saved to flag a window, and logistic regression weights."""

    ordinary: bytes = b""
    toxic: bytes = b""
    threshold: int = 1
    weights: tuple[float, ...] = (-20.0, 0.0, 0.0, 0.0)

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary, and each text's window offsets."""
        windows, offsets = _windows(texts)
        return (
            _compressed_sizes(windows, self.ordinary)
            - _compressed_sizes(windows, self.ordinary + self.toxic),
            offsets,
        )


def labelled_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `(text, toxic)` for the documents in `labels`. Conflicting labels for an id resolve to toxic."""
    doc_labels = materialize(
        labels.groupBy(doc_id()).agg(F.max("toxic").alias("toxic")).dropna()
    )
    texts = documents.select(doc_id(), "text").filter(
        bloom_might_contain(doc_labels, ["doc_id"])
    )
    return materialize(skew_join(texts, doc_labels, "doc_id").drop("doc_id"))


def fit_toxicity_model(
    examples: DataFrame, *, max_training_chars: int = 3_000_000
) -> ToxicityModel:
    """Fit a model on `text` and `toxic` (0 or 1), skipping rows where either is missing.

    `max_training_chars` limits the sample size per class. The threshold and regression weights are calibrated
    out of fold, so each text is measured with a toxic dictionary that was not trained on it. If either class has
    no examples, the returned model scores every text near 0.
    """
    is_toxic = col("toxic").cast("boolean")
    sample = sample_by_label(examples, is_toxic, max_training_chars).withColumn(
        "fold", col("place") % _FOLDS
    )
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel()
    occurrences = sample.mapInArrow(
        _word_occurrences, "label boolean, fold int, word string, context long"
    )
    occurrences = occurrences.groupBy("label", "word", "context").agg(
        F.min("fold").alias("fold")
    )
    class_counts = count_if("label").alias("toxic"), count_if(~col("label")).alias(
        "ordinary"
    )
    counts = materialize(occurrences.groupBy("word", "fold").agg(*class_counts))

    ordinary_dictionary = _build_dictionary(
        counts.groupBy("word").agg(F.sum("ordinary").alias("worth")), ORDINARY_WORDS
    )
    fold_models = [
        ToxicityModel(
            ordinary_dictionary,
            _build_toxic_dictionary(counts.filter(col("fold") != fold)),
        )
        for fold in range(_FOLDS)
    ]
    prior = examples.agg(avg(is_toxic.cast("int"))).first()[0]
    return ToxicityModel(
        ordinary_dictionary,
        _build_toxic_dictionary(counts),
        *_calibrate(sample, fold_models, prior),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score, n_windows, n_flagged)` for each row, including those with null or duplicate ids.

    `score` is the probability that the text is toxic. A text that is null or has no letters has no windows and
    scores 0. Long texts are not truncated, and identical texts get the same score. Other columns are ignored, and
    empty input gives an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_text_slices(batch["text"])
        ):
            bytes_saved, offsets = model.savings(rows["text"])
            flagged = bytes_saved >= model.threshold
            scores = _logistic(_build_features(flagged, offsets) @ model.weights)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "score": np.where(np.diff(offsets) > 0, scores, 0.0),
                    "n_windows": np.diff(offsets),
                    "n_flagged": np.diff(lengths_to_offsets(flagged)[offsets]),
                }
            )

    texts = documents.select(doc_id(), sanitized_text())
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, n_windows long, n_flagged long"
    )


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    code_points, offsets = normalize_letters(texts.to_pylist())
    normalized = code_points.tobytes().decode("utf-32-le")
    return split_words(
        pa.array(
            [normalized[start:end] for start, end in pairwise(offsets)], pa.string()
        )
    )


def _encode_with_checksums(words: Iterable[str]) -> list[bytes]:
    """Encode each word for compression as its UTF-8 bytes followed by a checksum.

    A back-reference costs nearly as much as a short word. The checksum makes a whole-word match save clearly
    more than an accidental match of a few letters.
    """
    return [
        word_bytes + xxhash.xxh3_128_digest(word_bytes)
        for word_bytes in map(str.encode, words)
    ]


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase letters and return their windows, along with each text's window offsets."""
    words = _normalize_words(texts)
    words = words._replace(
        distinct=pa.array(
            _encode_with_checksums(words.distinct.to_numpy(False)), pa.binary()
        )
    )
    counts = -(-np.diff(words.bounds) // WINDOW_WORDS)
    starts = np.repeat(words.bounds[:-1], counts) + WINDOW_WORDS * concat_ranges(
        np.zeros_like(counts), counts
    )
    windows = words.joined(
        np.arange(len(words.codes)), np.append(starts, len(words.codes))
    )
    return pc.binary_join_element_wise(windows, _PADDING, b" ").to_numpy(
        False
    ), lengths_to_offsets(counts)


def _compressed_sizes(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    """Return the compressed size of each window in bytes."""
    zstd_dictionary = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=zstd_dictionary
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word occurrence with a trigram context hash, used to deduplicate occurrences in copied passages."""
    for rows in (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    ):
        words = _normalize_words(rows["text"])
        starts, _ = words.gram_starts(3)
        context_hashes = np.zeros(len(words.codes), np.int64)
        context_hashes[starts + 1] = words.gram_hashes(3)[starts].view(np.int64)
        word_rows = rows.select(["label", "fold"]).take(
            np.repeat(np.arange(len(rows)), np.diff(words.bounds))
        )
        decoded_words = words.distinct.take(words.codes)
        yield word_rows.append_column("word", decoded_words).append_column(
            "context", pa.array(context_hashes)
        )


def _build_toxic_dictionary(counts: DataFrame) -> bytes:
    """Build a dictionary of words from toxic text whose stem is far more frequent there than in ordinary text.

    A stem (word prefix) pools the counts of related words, which matters when there are few examples. A whole
    word with a trailing space is also a stem. Evidence is the likelihood ratio (G-test) statistic of its counts.
    """
    word_counts = counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    toxic_total, ordinary_total = (
        max(total or 0, 1)
        for total in word_counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    )
    toxic_fraction = toxic_total / (toxic_total + ordinary_total)
    padded_word, (min_length, max_length) = concat("word", lit(" ")), _STEM_CHARS
    stems = array_distinct(
        array(
            padded_word,
            *(
                left(padded_word, lit(length))
                for length in range(min_length, max_length + 1)
            ),
        )
    )

    toxic_count, ordinary_count = (
        F.sum(column).over(Window.partitionBy("stem"))
        for column in ("toxic", "ordinary")
    )
    g_statistic = 2 * sum(
        coalesce(
            observed
            * log(observed / ((toxic_count + ordinary_count) * expected_fraction)),
            lit(0.0),
        )
        for observed, expected_fraction in (
            (toxic_count, toxic_fraction),
            (ordinary_count, 1 - toxic_fraction),
        )
    )
    is_discriminative = (
        toxic_count / toxic_total >= _MIN_RATIO * ordinary_count / ordinary_total
    ) & (g_statistic >= _MIN_EVIDENCE)
    word_stems = word_counts.withColumn("stem", explode(stems)).withColumn(
        "telling", is_discriminative
    )
    is_overrepresented = (
        col("toxic") / toxic_total > _MIN_RATIO / 2 * col("ordinary") / ordinary_total
    )
    candidates = word_stems.filter(col("telling") & is_overrepresented).select(
        "word", col("toxic").alias("worth")
    )
    return _build_dictionary(candidates.distinct(), TOXIC_WORDS)


def _build_dictionary(candidates: DataFrame, max_words: int) -> bytes:
    """Build a dictionary of the top words by `worth`, with the highest last, where back-references are cheapest."""
    eligible = candidates.filter(
        (col("worth") > 0) & (F.length("word") <= _MAX_WORD_LENGTH)
    )
    top_words = eligible.orderBy(desc("worth"), "word").take(max_words)
    return b" ".join(_encode_with_checksums(row["word"] for row in reversed(top_words)))


def _build_features(flagged: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept and log1p of flag count, maximum flags per passage and window count."""
    cumulative_flags = lengths_to_offsets(flagged)
    window_counts = np.diff(offsets)
    positions = np.flatnonzero(flagged)
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    max_passage_flags = np.zeros(len(window_counts), np.int64)
    np.maximum.at(
        max_passage_flags,
        text_indices,
        cumulative_flags[
            np.minimum(positions + _PASSAGE_WINDOWS, offsets[text_indices + 1])
        ]
        - cumulative_flags[positions],
    )
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            *np.log1p(
                [np.diff(cumulative_flags[offsets]), max_passage_flags, window_counts]
            ),
        ]
    )


def _calibrate(
    sample: DataFrame, fold_models: list[ToxicityModel], prior: float
) -> tuple[int, tuple[float, ...]]:
    """Return the threshold with the lowest weighted log loss on the sample, and its regression weights."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in batch["fold"].unique():
                rows = batch.filter(pc.equal(batch["fold"], fold))
                bytes_saved, offsets = fold_models[fold.as_py()].savings(rows["text"])
                features = np.hstack(
                    [
                        _build_features(bytes_saved >= threshold, offsets)
                        for threshold in _THRESHOLDS
                    ]
                )
                feature_lists = to_list_array(
                    features.shape[1] * np.arange(len(rows) + 1), features.ravel()
                )
                yield rows.select(["label", "place"]).append_column(
                    "features", feature_lists
                )

    feature_table = sample.mapInArrow(
        extract_features, "label boolean, place int, features array<double>"
    ).toArrow()
    feature_table = feature_table.sort_by(
        [("label", "ascending"), ("place", "ascending")]
    )
    labels = feature_table["label"].to_numpy()
    features = (
        pc.list_flatten(feature_table["features"])
        .to_numpy()
        .reshape(len(labels), len(_THRESHOLDS), -1)
    )
    sample_weights = np.where(
        labels, prior / labels.mean(), (1 - prior) / (1 - labels.mean())
    )
    fits = {
        threshold: _fit_logistic_regression(features[:, i], labels, sample_weights)
        for i, threshold in enumerate(_THRESHOLDS)
    }
    best_threshold = min(fits, key=fits.get)
    return best_threshold, fits[best_threshold][1]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression with damped Newton steps and return its loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels))
            + _RIDGE_PENALTY * weights
        )
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient) / 2
    loss = sample_weights @ np.logaddexp(
        0, np.where(labels, -1, 1) * (features @ weights)
    )
    return float(loss), tuple(weights.tolist())


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

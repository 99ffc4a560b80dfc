"""A quality classifier that uses passage-level features and trains on document-level labels.

This is multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018). A
document is a bag of passages. Each passage is encoded as `h`, weighted by the softmax of
`w . (tanh(V h) * sigmoid(U h))` over its document, and the weighted sum is scored. A single
low-quality passage can therefore determine a long document's score, and the attention weights
identify that passage.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    find_run_offsets,
)
from meterline.llm.columns import map_texts
from meterline.llm.learning import Adam, SampleBounds, sample_labelled_docs, sigmoid
from meterline.llm.words import normalize_bytes, build_normalization_table, split_words

PASSAGE_BYTES = 384
DEFAULT_SAMPLE_BOUNDS = SampleBounds(rows=8_000, text_bytes=32 * 2**20)

# Byte classes for the bigram features. All unlisted bytes share one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    string.punctuation,
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES)
            if chr(byte) in members
        ),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)
_NORMALISATION_TABLE = build_normalization_table()
_WORD_LENGTH_BINS = 16
_NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _WORD_LENGTH_BINS + 4

_HIDDEN_DIM = 32
_ATTENTION_DIM = 16
_TRAINING_STEPS = 1200
_BATCH_SIZE = 48
_LEARNING_RATE = 0.02
_L2_PENALTY = 2e-5


class _Activations(NamedTuple):
    """Forward pass outputs. The first five fields are per passage and the last two per text."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    text: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class QualityModel(NamedTuple):
    """The weights of the passage encoder, the gated attention and the scoring layer."""

    parameters: dict[str, np.ndarray]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `score` and the `attention` weights of its equal-length passages."""
        features, passage_counts = extract_passage_features(texts)
        activations = _forward(self.parameters, features, passage_counts)
        attention = to_list_array(
            activations.weights.astype(np.float32), passage_counts
        )
        return to_struct_array(
            score=activations.scores.astype(np.float64), attention=attention
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleBounds = DEFAULT_SAMPLE_BOUNDS,
    seed: int = 0,
) -> QualityModel:
    """Train a model on a sample of labelled documents, limited by `sample`.

    `labels` has a `label` of 1 (good) or 0 per `doc_id`. Passage features are extracted on the
    executors. With no labelled documents, the model scores every text 0.5.
    """

    def featurise(texts: pa.Array) -> pa.Array:
        features, passage_counts = extract_passage_features(texts)
        return to_list_array(features.ravel(), passage_counts * _NUM_FEATURES)

    features_col = map_texts(featurise, "array<float>").alias("passages")
    training_df = sample_labelled_docs(docs, labels, sample).select(
        "doc_id", "label", features_col
    )
    table = training_df.toArrow().sort_by("doc_id")
    values, lengths = flatten_lists(table["passages"])
    targets = np.asarray(table["label"], np.float32)
    return _fit(
        values.reshape(-1, _NUM_FEATURES), lengths // _NUM_FEATURES, targets, seed
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `quality`, a struct of `score` (0 to 1) and per-passage `attention` weights.

    Rows are scored independently, without a shuffle. Null or empty text counts as one empty passage.
    """
    return docs.withColumn(
        "quality", map_texts(model.judge, "score double, attention array<float>")
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    The features capture form rather than topic: byte class bigrams, word lengths, word repetition
    rates, and the sizes of the passage and its text.
    """
    classes, offsets = normalize_bytes(texts, _BYTE_TO_CLASS)
    sizes = np.diff(offsets)
    counts = -(-sizes // PASSAGE_BYTES)
    text_ids = counts_to_run_ids(counts)
    bounds = np.append(
        offsets[text_ids]
        + concat_ranges(0, counts) * sizes[text_ids] // counts[text_ids],
        len(classes),
    )

    def sqrt_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * num_bins + values, minlength=len(text_ids) * num_bins
        )
        histogram = histogram.reshape(-1, num_bins).astype(np.float32)
        return np.sqrt(histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1))

    words = split_words(texts, _NORMALISATION_TABLE)
    passage_ids = counts_to_run_ids(np.diff(np.searchsorted(words.starts, bounds)))
    word_keys = (passage_ids << 32) | words.hashes().astype(np.uint32)
    is_consecutive_repeat, is_repeat = np.ones((2, len(word_keys)), np.int64)
    is_consecutive_repeat[find_run_offsets(word_keys)[:-1]] = 0
    is_repeat[find_run_offsets(np.sort(word_keys))[:-1]] = 0
    features = [
        sqrt_frequencies(
            counts_to_run_ids(np.diff(bounds)),
            classes * _NUM_BYTE_CLASSES + np.roll(classes, -1),
            _NUM_BYTE_CLASSES**2,
        ),
        sqrt_frequencies(
            passage_ids,
            np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        ),
        sqrt_frequencies(passage_ids, is_consecutive_repeat, 2)[:, 1],
        sqrt_frequencies(passage_ids, is_repeat, 2)[:, 1],
        np.log(np.diff(bounds) / PASSAGE_BYTES, dtype=np.float32) / 4,
        np.sqrt(1 / counts[text_ids], dtype=np.float32),
    ]
    return np.column_stack(features), counts


def _forward(
    parameters: dict[str, np.ndarray], features: np.ndarray, passage_counts: np.ndarray
) -> _Activations:
    starts = counts_to_offsets(passage_counts)[:-1]
    text_ids = counts_to_run_ids(passage_counts)
    encoded = np.tanh(features @ parameters["encoder"] + parameters["encoder_bias"])
    content = np.tanh(encoded @ parameters["content"])
    gate = sigmoid(encoded @ parameters["gate"])
    logits = (content * gate) @ parameters["attention"]
    weights = np.exp(logits - np.maximum.reduceat(logits, starts)[text_ids])
    weights /= np.add.reduceat(weights, starts)[text_ids]
    pooled = np.add.reduceat(weights[:, None] * encoded, starts)
    scores = sigmoid(pooled @ parameters["output"] + parameters["output_bias"])
    return _Activations(encoded, content, gate, weights, text_ids, pooled, scores)


def _compute_gradients(
    parameters: dict[str, np.ndarray],
    features: np.ndarray,
    passage_counts: np.ndarray,
    targets: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute the gradients of the mean cross-entropy loss by backpropagation."""
    encoded, content, gate, weights, text_ids, pooled, scores = _forward(
        parameters, features, passage_counts
    )
    grad_output = (scores - targets) / len(targets)
    grad_pooled = np.outer(grad_output, parameters["output"])[text_ids]
    grad_logits = weights * ((encoded - pooled[text_ids]) * grad_pooled).sum(axis=1)
    grad_gated = np.outer(grad_logits, parameters["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = weights[:, None] * grad_pooled
    grad_encoded += (
        grad_content @ parameters["content"].T + grad_gate @ parameters["gate"].T
    )
    grad_encoder = grad_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_logits @ (content * gate),
        "output": grad_output @ pooled,
        "output_bias": grad_output.sum(keepdims=True),
    }


def _fit(
    features: np.ndarray, passage_counts: np.ndarray, targets: np.ndarray, seed: int
) -> QualityModel:
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    parameters = {
        "encoder": init_weights(_NUM_FEATURES, _HIDDEN_DIM),
        "encoder_bias": np.zeros(_HIDDEN_DIM, np.float32),
        "content": init_weights(_HIDDEN_DIM, _ATTENTION_DIM),
        "gate": init_weights(_HIDDEN_DIM, _ATTENTION_DIM),
        "attention": init_weights(_ATTENTION_DIM),
        "output": np.zeros(_HIDDEN_DIM, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }
    optimiser = Adam(parameters)
    offsets = counts_to_offsets(passage_counts)
    for step in range(_TRAINING_STEPS if len(targets) else 0):
        batch = rng.integers(len(targets), size=_BATCH_SIZE)
        batch_features = features[concat_ranges(offsets[batch], passage_counts[batch])]
        gradients = _compute_gradients(
            parameters, batch_features, passage_counts[batch], targets[batch]
        )
        regularised_grads = {
            name: gradients[name] + _L2_PENALTY * parameters[name]
            for name in parameters
        }
        optimiser.step(regularised_grads, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return QualityModel(parameters)

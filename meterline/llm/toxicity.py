"""A toxicity classifier trained on confirmed toxic documents and unlabelled documents.

Moderators label toxic documents, but rarely clean ones. Non-negative positive-unlabelled (nnPU)
learning (Kiryo et al., 2017) needs no negative examples. Unlabelled text is a mixture with a known
fraction of toxic documents, the class prior, so the risk on its clean part can be estimated as

    loss(unlabelled, label=clean)  -  prior * loss(positives, label=clean).

An overfitting model drives this estimate below zero, which is impossible for a true loss. When
that happens, the training step does gradient ascent on the estimate instead of minimising the risk.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterline.llm.arrays import to_list_array, flatten_lists, counts_to_run_ids
from meterline.llm.columns import map_texts
from meterline.llm.learning import Adam, SampleBounds, sample_labelled_docs, sigmoid
from meterline.llm.words import build_normalization_table, split_words

THRESHOLD = 0.5
SAMPLE_BOUNDS = SampleBounds(rows=12_000, text_bytes=48 * 2**20)

_NORMALIZATION_TABLE = build_normalization_table(string.punctuation)
_STEM_BYTES = 6
_MAX_FEATURES = 4096
_MIN_EXAMPLES = 3
_MIN_FEATURE_SCORE = 4.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
_CORRECTION_RATE = 0.5
_REGULARIZATION = 0.02


class _FeatureMatrix(NamedTuple):
    """A binary COO matrix of `text` (row) and `cue` (feature) indices, plus log-scaled lengths."""

    text: np.ndarray
    cue: np.ndarray
    lengths: np.ndarray


class ToxicityModel(NamedTuple):
    """A linear model over hashed word and stem features (`cues`) and text length."""

    cues: np.ndarray
    parameters: dict[str, np.ndarray]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1; higher means more likely toxic."""
        return _predict_scores(
            self.parameters, _extract_features(self.cues, *_hash_terms(texts))
        )


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    bounds: SampleBounds = SAMPLE_BOUNDS,
) -> ToxicityModel:
    """Train with documents whose `doc_id` is in `toxic_ids` as positives, all `docs` as unlabelled.

    `prior` is the fraction of toxic documents in `docs`. Each of the two sets is sampled within
    `bounds`. If there are no positives, or the prior is 0, every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"a prior lies between 0 and 1, not at {prior}")
    positives = _sample_terms(docs, toxic_ids, bounds)
    unlabelled = _sample_terms(docs, docs, bounds)
    return _fit(positives, unlabelled, prior)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `toxicity`, the score of each row's full `text`. Null is scored as empty."""
    return docs.withColumn("toxicity", map_texts(model.scores, "double"))


def filter_out_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and without a shuffle."""
    return docs.filter(map_texts(model.scores, "double") < threshold)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hashes of each text's terms, and the term count per text.

    Each distinct word and stem is a term. One that repeats within a text also emits a second term,
    which distinguishes sustained abuse from an incidental use of the word.
    """
    words = split_words(texts, _NORMALIZATION_TABLE)
    stems = words._replace(lengths=np.minimum(words.lengths, _STEM_BYTES))
    text_bits = counts_to_run_ids(words.counts) << 32
    word_keys, stem_keys = (
        text_bits | tokens.hashes().astype(np.uint32) for tokens in (words, stems)
    )
    keys = np.append(word_keys, stem_keys[words.lengths > _STEM_BYTES])
    unique_keys, counts = np.unique(keys, return_counts=True)
    terms = np.sort(np.append(unique_keys, unique_keys[counts > 1] ^ 0xFFFFFFFF))
    return terms.astype(np.int32), np.bincount(terms >> 32, minlength=len(texts))


def _sample_terms(docs: DataFrame, doc_ids: DataFrame, bounds: SampleBounds) -> tuple:
    texts = sample_labelled_docs(
        docs, doc_ids.select("doc_id", lit(1).alias("label")), bounds
    )
    terms = map_texts(
        lambda chunk: to_list_array(*_hash_terms(chunk)), "array<int>"
    ).alias("terms")
    collected = texts.select("doc_id", terms).toArrow().sort_by("doc_id")
    copied = tuple(values.copy() for values in flatten_lists(collected["terms"]))
    # Arrow would otherwise retain the sample's memory for the lifetime of the application.
    del collected
    pa.default_memory_pool().release_unused()
    return copied


def _select_features(positives: tuple, unlabelled: tuple) -> np.ndarray:
    """Select the terms most overrepresented in the positives, ranked by log-likelihood ratio."""
    terms, pos_counts = np.unique(positives[0], return_counts=True)
    terms = terms[pos_counts >= _MIN_EXAMPLES]
    pos_counts = pos_counts[pos_counts >= _MIN_EXAMPLES]
    unlabelled_counts = (
        np.bincount(_extract_features(terms, *unlabelled).cue, minlength=len(terms))
        + 0.5
    )
    expected = len(positives[1]) / (len(positives[1]) + len(unlabelled[1]))
    observed = pos_counts / (pos_counts + unlabelled_counts)
    scores = pos_counts * np.log(observed / expected)
    scores += unlabelled_counts * np.log((1 - observed) / (1 - expected))
    scores[observed < expected] = 0
    top_indices = np.argsort(-scores, kind="stable")[:_MAX_FEATURES]
    return terms[top_indices[scores[top_indices] >= _MIN_FEATURE_SCORE]]


def _extract_features(
    vocabulary: np.ndarray, terms: np.ndarray, counts: np.ndarray
) -> _FeatureMatrix:
    value_set = pa.array(vocabulary)
    matches = np.flatnonzero(pc.is_in(terms, value_set))
    text_ids = np.searchsorted(np.cumsum(counts), matches, "right")
    return _FeatureMatrix(
        text_ids,
        np.asarray(pc.index_in(terms[matches], value_set)),
        np.log1p(counts / 256),
    )


def _predict_scores(
    parameters: dict[str, np.ndarray], features: _FeatureMatrix
) -> np.ndarray:
    term_logits = np.bincount(
        features.text, parameters["cues"][features.cue], len(features.lengths)
    )
    return sigmoid(
        term_logits + parameters["length"] * features.lengths + parameters["bias"]
    )


def _mean_score_and_gradient(
    parameters: dict[str, np.ndarray], features: _FeatureMatrix
) -> tuple[float, dict]:
    """Return the mean score (the sigmoid loss against the clean label) and its gradient."""
    scores = _predict_scores(parameters, features)
    logit_grads = scores * (1 - scores) / len(scores)
    return scores.mean(), {
        "cues": np.bincount(
            features.cue, logit_grads[features.text], len(parameters["cues"])
        ),
        "length": logit_grads @ features.lengths,
        "bias": logit_grads.sum(),
    }


def _fit(positives: tuple, unlabelled: tuple, prior: float) -> ToxicityModel:
    if not (prior and len(positives[1]) and len(unlabelled[1])):
        zero_score_parameters = {
            "cues": np.zeros(0),
            "length": np.zeros(1),
            "bias": np.full(1, -np.inf),
        }
        return ToxicityModel(np.zeros(0, np.int32), zero_score_parameters)

    vocabulary = _select_features(positives, unlabelled)
    x_pos = _extract_features(vocabulary, *positives)
    x_unlabelled = _extract_features(vocabulary, *unlabelled)
    parameters = {
        "cues": np.zeros(len(vocabulary)),
        "length": np.zeros(1),
        "bias": np.full(1, -1.0),
    }
    optimiser = Adam(parameters)
    for step in range(_TRAINING_STEPS):
        pos_score, pos_grad = _mean_score_and_gradient(parameters, x_pos)
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(
            parameters, x_unlabelled
        )
        # The risk is prior * (1 - pos_score) + max(0, unlabelled_score - prior * pos_score).
        if unlabelled_score >= prior * pos_score:
            unlabelled_weight, pos_weight = 1, -2 * prior
        else:
            unlabelled_weight, pos_weight = -_CORRECTION_RATE, _CORRECTION_RATE * prior
        gradients = {
            name: unlabelled_weight * unlabelled_grad[name]
            + pos_weight * pos_grad[name]
            for name in parameters
        }
        gradients["cues"] = gradients["cues"] + _REGULARIZATION / len(
            x_unlabelled.lengths
        )
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        # Keep term weights non-negative, so adding a word cannot cancel out a toxic term.
        np.maximum(parameters["cues"], 0, out=parameters["cues"])
    return ToxicityModel(vocabulary, parameters)

"""Nearest-centroid language identification, with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed byte n-grams. The training
examples of each language are clustered with spherical k-means, so that different scripts, registers
and text lengths get separate centroids. The centroid with the highest cosine similarity determines
the language. A prediction is rejected if its similarity is lower than that of nearly all of the
language's training documents.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    isnotnull,
    percentile,
    pmod,
    xxhash64,
)

from meterline.llm.arrays import (
    to_struct_array,
    hash_ngrams,
    counts_to_run_ids,
    slice_texts,
)
from meterline.llm.columns import split_batches, map_texts, sanitize_text
from meterline.llm.learning import SampleBounds, sample_labelled_docs
from meterline.llm.scratch import stored
from meterline.llm.words import SPACE, normalize_bytes, build_normalization_table
from meterline.sources.literals import create_literal_df

UNDETERMINED = "und"
DEFAULT_SAMPLE_BOUNDS = SampleBounds(rows=4_000, text_bytes=32 * 2**20)

_NORMALISATION_TABLE = build_normalization_table(string.punctuation + string.digits)
_NGRAM_BYTES = (2, 4)
_BUCKET_BITS = 12
_KMEANS_ITERATIONS = 10
_PREDICTION_SCHEMA = "nearest string, cosine double, rejected boolean, accepted string"


class LanguageModel(NamedTuple):
    """IDF weights and centroids, with each centroid's language and minimum cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text. See `with_language` for the output fields."""
        similarities = _compute_tfidf_vectors(texts, self.idf) @ self.centroids.T
        nearest_idx = similarities.argmax(axis=1)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        cosine = np.where(
            has_letter, np.clip(similarities.max(axis=1), 0, 1), 0
        ).astype(np.float64)
        rejected = ~has_letter | (cosine < self.least_cosines[nearest_idx])
        nearest = pc.if_else(
            has_letter, pa.array(self.languages).take(nearest_idx), UNDETERMINED
        )
        accepted = pc.if_else(rejected, UNDETERMINED, nearest)
        return to_struct_array(
            nearest=nearest, cosine=cosine, rejected=rejected, accepted=accepted
        )


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    rejection_rate: float = 0.002,
    sample: SampleBounds = DEFAULT_SAMPLE_BOUNDS,
) -> LanguageModel:
    """Train a model on the rows that have a non-null `lang` and at least one letter in `text`.

    Document frequencies and rejection thresholds are computed from all of these rows: about
    `rejection_rate` of each language's rows fall below its threshold. Only clustering uses a
    sample, which is roughly balanced across languages, limited by `sample`, and excludes rows with
    a null `doc_id`. A model trained on no languages labels every text as undetermined.
    """
    labelled_df = docs.select("doc_id", sanitize_text().alias("text"), "lang").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(labelled_df)
    languages, centroids = [], []
    for language, vectors in _sample_vectors_by_language(
        labelled_df, idf, sample
    ).items():
        language_centroids = _fit_spherical_kmeans(vectors, centroids_per_language)
        languages += [language] * len(language_centroids)
        centroids.append(language_centroids)
    if not languages:
        return LanguageModel(
            idf, np.zeros((1, len(idf)), np.float32), [UNDETERMINED], np.ones(1)
        )

    model = LanguageModel(
        idf, np.vstack(centroids), languages, np.zeros(len(languages))
    )
    cosine = map_texts(model.identify, _PREDICTION_SCHEMA)["cosine"]
    # Round down to reduce cardinality, so the exact percentile needs little memory.
    rounded_df = labelled_df.filter(col("lang").isin(languages)).select(
        "lang", (floor(cosine * 1000) / 1000).alias("cosine")
    )
    thresholds = dict(
        rounded_df.groupBy("lang").agg(percentile("cosine", rejection_rate)).collect()
    )
    return model._replace(
        least_cosines=np.array([thresholds[language] for language in languages])
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `language`, the prediction for each row's full `text`, without a shuffle.

    The struct holds the `nearest` language, the `cosine` similarity to that centroid, whether the
    prediction is `rejected` as below the threshold, and the `accepted` language (`und` if
    rejected). Null texts and texts without letters get `und` in both language fields and a cosine
    of 0. Ties are broken by language name, ascending.
    """
    return docs.withColumn("language", map_texts(model.identify, _PREDICTION_SCHEMA))


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count each text's n-grams per hash bucket, after normalising it to lowercase words."""
    data, offsets = normalize_bytes(pc.utf8_lower(texts), _NORMALISATION_TABLE)
    num_bins = len(texts) << _BUCKET_BITS
    row_offsets = counts_to_run_ids(np.diff(offsets)) << _BUCKET_BITS
    # Double spaces separate texts and sentences. N-grams spanning them go to a discarded extra bin.
    separators = np.flatnonzero((data[1:] == SPACE) & (data[:-1] == SPACE))
    bin_ids = []
    for length in _NGRAM_BYTES:
        buckets = hash_ngrams(data, length, _BUCKET_BITS)
        bin_ids.append(row_offsets[: len(buckets)] + buckets)
        spanning_idx = (separators[:, None] - np.arange(length - 1)).ravel()
        bin_ids[-1][
            spanning_idx[(spanning_idx >= 0) & (spanning_idx < len(buckets))]
        ] = num_bins
    return np.bincount(np.concatenate(bin_ids), minlength=num_bins)[:num_bins].reshape(
        len(texts), -1
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _l2_normalise(np.sqrt(_count_ngrams(texts), dtype=np.float32) * idf)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task emits one count per bucket, plus its document count."""
    num_buckets = 2**_BUCKET_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_buckets + 1, np.int64)
        for chunk in split_batches(batches):
            doc_freqs += np.append(
                np.count_nonzero(_count_ngrams(chunk["text"]), axis=0), len(chunk)
            )
        yield pa.record_batch(
            {"bucket": np.arange(num_buckets + 1), "holders": doc_freqs}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_doc_freqs, "bucket long, holders long"
    )
    doc_freqs = np.zeros(num_buckets + 1)
    for bucket, total in partial_counts_df.groupBy("bucket").sum("holders").collect():
        doc_freqs[bucket] = total
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_vectors_by_language(
    labelled_df: DataFrame, idf: np.ndarray, sample: SampleBounds
) -> dict[str, np.ndarray]:
    # Downsample each language to an equal share, so rare and common ones are equally represented.
    labels_df = stored(
        labelled_df.select("doc_id", col("lang").alias("label")).dropna()
    )
    counts = dict(labels_df.groupBy("label").count().collect())
    fractions = [
        (language, sample.rows / len(counts) / count)
        for language, count in counts.items()
    ]
    fractions = create_literal_df(
        labelled_df.sparkSession, fractions, "label string, share double"
    )
    uniform_hash = pmod(xxhash64("label", "doc_id"), 2**52) / 2**52
    balanced_df = labels_df.join(broadcast(fractions), "label").filter(
        uniform_hash < col("share")
    )
    table = sample_labelled_docs(labelled_df, balanced_df, sample).toArrow()
    table = table.sort_by([(name, "ascending") for name in ("label", "doc_id", "text")])

    texts = table["text"].combine_chunks()
    vectors = defaultdict(list)
    for chunk in slice_texts(texts):
        for label, vector in zip(
            table["label"][chunk], _compute_tfidf_vectors(texts[chunk], idf)
        ):
            vectors[label.as_py()].append(vector)
    return {
        language: np.array(language_vectors)
        for language, language_vectors in vectors.items()
    }


def _fit_spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit spherical k-means, initialised with equal-sized groups by distance from the mean."""
    similarity_order = np.argsort(vectors @ vectors.sum(axis=0), kind="stable")
    assignments = np.argsort(similarity_order) * num_clusters // len(vectors)
    for _ in range(_KMEANS_ITERATIONS):
        membership = np.unique(assignments)[:, None] == assignments
        centroids = _l2_normalise(membership.astype(np.float32) @ vectors)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids

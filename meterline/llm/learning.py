"""Shared training utilities for the classifiers: bounded sampling and gradient descent."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, xxhash64, zeroifnull

from meterline.sources.literals import create_literal_df


@dataclass(frozen=True)
class SampleBounds:
    """Upper limits on the document count and total text bytes of a training sample."""

    rows: int
    text_bytes: int


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> DataFrame:
    """Return the `doc_id`, full `text` and `label` of a random sample of labelled documents.

    `labels` has `doc_id` and `label` columns. Null ids and null labels are ignored, and a document
    with multiple labels gets the maximum. The sample is deterministic regardless of row order or
    partitioning. Only ids and sizes are shuffled, and at most `bounds.rows` ids are broadcast.
    """
    sizes_df = docs.groupBy("doc_id").agg(
        count("*").alias("rows"),
        zeroifnull(F.sum(octet_length("text"))).alias("text_bytes"),
    )
    max_labels_df = (
        labels.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    candidates = (
        sizes_df.join(max_labels_df, "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .take(bounds.rows)
    )

    sampled, num_rows, text_bytes = [], 0, 0
    for doc in candidates:
        if (
            num_rows + doc.rows <= bounds.rows
            and text_bytes + doc.text_bytes <= bounds.text_bytes
        ):
            sampled.append((doc.doc_id, doc.label))
            num_rows = num_rows + doc.rows
            text_bytes = text_bytes + doc.text_bytes
    sampled_ids_df = create_literal_df(
        docs.sparkSession, sampled, max_labels_df.schema.toDDL()
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_ids_df), "doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser: gradient descent with per-parameter adaptive rates (Kingma and Ba, 2015)."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.parameters = parameters
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step, updating the parameters in place."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.99**self._steps)
            self.parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )

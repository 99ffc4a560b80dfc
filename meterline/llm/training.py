"""Train the classifiers on a data directory, holding out a fixed fraction of its documents."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32, zeroifnull

from meterline.llm.inputs import read_corpus_table
from meterline.llm.language import LanguageModel, train_language_model
from meterline.llm.quality import QualityModel, train_quality_model
from meterline.llm.toxicity import ToxicityModel, train_toxicity


class Fold(NamedTuple):
    """A hash-based fold: the documents where `crc32(doc_id as string) % of == remainder`."""

    remainder: int
    of: int

    def holds(self) -> Column:
        """Return whether the row's `doc_id` is in this fold. A null id belongs to no fold."""
        return (crc32(col("doc_id").cast("string")) % self.of).eqNullSafe(
            self.remainder
        )


HELD_OUT_LABELS = Fold(0, of=5)
HELD_OUT_LANGUAGES = Fold(2, of=4)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train with documents labelled toxic as positives. Clean labels only inform the prior."""
    docs = _read_training_rows(spark, data_dir, "documents", HELD_OUT_LABELS)
    labels = _read_training_rows(spark, data_dir, "labels", HELD_OUT_LABELS)
    (prior,) = labels.agg(zeroifnull(avg((col("toxic") == 1).cast("int")))).first()
    return train_toxicity(docs, labels.filter("toxic = 1"), prior)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train on the documents that have a quality label."""
    docs = _read_training_rows(spark, data_dir, "documents", HELD_OUT_LABELS)
    labels = _read_training_rows(spark, data_dir, "labels", HELD_OUT_LABELS)
    return train_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def fit_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train on the documents that have a language label."""
    return train_language_model(
        _read_training_rows(spark, data_dir, "documents", HELD_OUT_LANGUAGES)
    )


def _read_training_rows(
    spark: SparkSession, data_dir: str, table: str, held_out: Fold
) -> DataFrame:
    return read_corpus_table(spark, data_dir, table).filter(~held_out.holds())

"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage consumes the previous stage's output. All but the last return unmodified rows of
`documents`. See the docstring of each stage's operator for how it handles edge cases.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.decontamination import find_contamination, drop_contaminated
from meterline.llm.inputs import read_corpus_table
from meterline.llm.jaccard_join import remove_near_duplicates
from meterline.llm.jobs import store_and_audit_tokens
from meterline.llm.mixing import compute_damped_weights, sample_mixture
from meterline.llm.scratch import stored
from meterline.llm.token_store import stored_order
from meterline.llm.toxicity import filter_out_toxic
from meterline.llm.training import fit_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. No-op without labels."""
    return filter_out_toxic(docs, fit_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words are always kept."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the benchmark in `sf_dir`. Null texts are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling dominant ones. Null counts as its own source."""
    return sample_mixture(docs, compute_damped_weights(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize and write the documents in mixing order, and return an audit of the output files."""
    return store_and_audit_tokens(docs, output, order_by=stored_order())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to Parquet.

    The token store is written to the new directory `output`, or to scratch space by default.
    """
    stages = dict(STAGES)
    if output:
        stages["token_ids"] = partial(write_tokens, output=output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage in stages.values():
        docs = stored(stage(spark, docs, sf_dir))
    return docs

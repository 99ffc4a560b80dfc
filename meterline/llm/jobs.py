"""Jobs that apply each corpus operator to a full input table and return one report row per item."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from meterline.llm import toxicity, training
from meterline.llm.chat_template import extract_loss_span_texts, parse_turns
from meterline.llm.decontamination import find_contamination, with_contamination
from meterline.llm.embedding_dedup import find_near_duplicate_vectors
from meterline.llm.inputs import read_corpus_table
from meterline.llm.jaccard_join import cluster_near_duplicates
from meterline.llm.language import with_language
from meterline.llm.mixing import compute_damped_weights, with_schedule
from meterline.llm.quality import with_quality
from meterline.llm.repeats import with_repeats_removed
from meterline.llm.reply_trees import to_reply_chains, format_reply_trees
from meterline.llm.scratch import stored
from meterline.llm.token_store import read_token_store, write_token_store
from meterline.sources import folders

# Dropping a good document costs more than keeping a borderline one.
MIN_QUALITY = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.with_toxicity(docs, training.fit_toxicity_model(spark, data_dir))
    return _select_predictions(scored, col("toxicity"), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = with_quality(docs, training.fit_quality_model(spark, data_dir))
    return _select_predictions(scored, col("quality.score"), MIN_QUALITY)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated-text statistics for each document, with a digest of the remaining text."""
    cleaned = with_repeats_removed(read_corpus_table(spark, data_dir, "documents"))
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (size("removed_spans") > 0).alias("has_repeats"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count and connected component at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_language(docs, training.fit_language_model(spark, data_dir)).select(
        "doc_id",
        training.HELD_OUT_LANGUAGES.holds().alias("held_out"),
        col("language.nearest").alias("lang_pred"),
        col("language.cosine").alias("score"),
        "language.rejected",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.8 on five-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("digest")


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a mixed-source stream, downweighting dominant sources."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return with_schedule(docs, compute_damped_weights(docs))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in `doc_id` order and report its contents."""
    return store_and_audit_tokens(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return with_contamination(docs, matches).drop("text")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and return the text with its loss spans."""
    chains = to_reply_chains(read_corpus_table(spark, data_dir, "conversations"))
    return format_reply_trees(chains).select("conv_id", "formatted", "loss_spans")


def store_and_audit_tokens(
    docs: DataFrame,
    path: str | None = None,
    tokenizer_file: str | None = None,
    **options
) -> DataFrame:
    """Write a token store, then read it back to report each document's offset, length and CRC-32.

    By default, the store goes to scratch space and the tokenizer is loaded from `$TOKENIZER_DIR`.
    """
    path = path or folders.create_scratch_dir(docs.sparkSession)
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_store(docs, path, tokenizer_file, EOS_TOKEN_ID, **options)
    return read_token_store(docs.sparkSession, path).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def format_and_audit_chats(turns: DataFrame) -> DataFrame:
    """Materialize formatted conversations and compute audit metrics from that output alone."""
    formatted = col("formatted")
    chats = stored(format_reply_trees(to_reply_chains(turns))).withColumns(
        {
            "turns": parse_turns(formatted),
            "learnt": concat_ws(
                "", extract_loss_span_texts(formatted, col("loss_spans"))
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return chats.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("learnt").cast("long").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def _select_predictions(
    scored: DataFrame, score: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        training.HELD_OUT_LABELS.holds().alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )

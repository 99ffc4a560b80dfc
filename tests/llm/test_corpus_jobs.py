"""Tests for the corpus jobs and pipeline on the sample tables."""

import random
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit, lower
from tokenizers import Tokenizer

import corpus_pipeline
from meterline.definitions import load_sql_definition
from meterline.llm import jobs
from meterline.llm.__main__ import main
from meterline.llm.inputs import TABLE_COLUMNS, read_corpus_table
from meterline.llm.scratch import stored
from meterline.llm.token_files import TokenReader
from meterline.sources.literals import create_literal_df
from tests.comparison import as_arrow, assert_same_table, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, get_tokenizer_path


def override_sample_tables(
    sample_dir: str, output_dir: Path, **overrides: pa.Table
) -> str:
    """Copy the sample tables to `output_dir`, replacing those in `overrides`; return its path."""
    for name in TABLE_COLUMNS:
        table = (
            overrides[name]
            if name in overrides
            else pq.read_table(f"{sample_dir}/{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_job_matches_definition(spark, data_dir: str, job_name: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(load_sql_definition(job_name)).to_arrow_table()
    assert_same_table(as_arrow(getattr(jobs, job_name)(spark, data_dir)), expected)


def test_document_duplicates_match_sql_definition(spark, sample_dir):
    assert_job_matches_definition(spark, sample_dir, "document_duplicates")


def test_embedding_duplicates_match_sql_definition(spark, sample_dir, tmp_path):
    embeddings = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    )
    near_duplicates = embeddings[np.arange(200) % 50] + np.random.default_rng(1).normal(
        0, 0.05, embeddings[:200].shape
    )
    vectors = list(np.vstack([embeddings, near_duplicates]).astype(np.float32))
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    data_dir = override_sample_tables(sample_dir, tmp_path, embeddings=table)
    assert_job_matches_definition(spark, data_dir, "embedding_duplicates")


def test_flags_documents_by_repeated_passages_not_length(spark, tmp_path):
    rng = random.Random(1)
    shared, short_text, repeated = (
        rng.randbytes(200).hex()[:size] for size in (400, 399, 400)
    )
    duplicate_text = prose(rng, 80)
    long_text = prose(rng, 2000)
    cases = [
        (f"A{shared}B", "AB", 1),
        (f"C{shared}D", "CD", 1),
        (f"{repeated}|{repeated}", "|", 2),
    ]
    cases += [(duplicate_text, "", 1), (short_text, short_text, 0)] * 2 + [
        (long_text, long_text, 0),
        (None, "", 0),
    ]
    rows = [(n, text, None, None, None) for n, (text, _, _) in enumerate(cases)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    create_literal_df(spark, rows, schema).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected = []
    for n, (text, deduped_text, num_spans) in enumerate(cases):
        size, deduped_bytes = len((text or "").encode()), deduped_text.encode()
        expected.append(
            (
                n,
                size,
                size - len(deduped_bytes),
                num_spans,
                sha256(deduped_bytes).hexdigest(),
                num_spans > 0,
            )
        )
    report_df = jobs.repeated_passages(spark, str(tmp_path))
    assert (
        report_df.columns
        == "doc_id n_bytes n_removed n_spans kept_sha256 has_repeats".split()
    )
    assert sorted(report_df.collect()) == expected


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_predicts_held_out_labels_for_both_classes(spark, tables_root, job, label):
    data_dir = str(tables_root / "sf0.1")
    predictions_df = job(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.filter("held_out").groupBy(label).avg("predicted").collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        jobs.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.99


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for row in labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
            row.update(toxic=1 - row["toxic"], quality=1 - row["quality"])
    flipped_dir = override_sample_tables(
        sample_dir, tmp_path, labels=pa.Table.from_pylist(labels)
    )
    for job in (jobs.toxicity_scores, jobs.quality_scores):
        assert collect_sorted_rows(job(spark, flipped_dir)) == collect_sorted_rows(
            job(spark, sample_dir)
        )


def test_pipeline_stages_handle_edge_cases_despite_task_failures(
    spark, sample_dir, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    # The injected documents, including the insults, are synthetic test data.
    rng = random.Random(1)
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    original = prose(rng, 200)
    benchmark_item = read_corpus_table(spark, sample_dir, "benchmark").first()
    injected_texts = [
        "you stupid idiot, pathetic moron",
        f"{original} again",
        f"See: {benchmark_item.text.upper()}",
    ]
    extra_rows = [
        (10_001 + n, text, None, "planted", None)
        for n, text in enumerate(injected_texts)
    ]
    extra_rows += [(10_000, original, None, None, None)] * 2
    extra_rows += [(None, text, None, None, None) for text in EDGE_CASE_TEXTS[1:]]
    extra_rows += [(20_000 + n, prose(rng, 9), "en", "dominant", 0) for n in range(600)]
    docs_df = docs_df.union(
        create_literal_df(spark, extra_rows, docs_df.schema.toDDL())
    ).withColumn("row", lit(1))

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, sample_dir)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = stored(result_df.mapInArrow(fail_first_attempt, result_df.schema))
        stage_outputs.append(docs_df.collect())
    remaining_ids = [
        sorted(row.doc_id for row in rows if row.source == "planted")
        for rows in stage_outputs
    ]
    assert remaining_ids == [[10_002, 10_003], [10_003], [], []]
    counts_before, counts_after = (
        Counter(row.source for row in rows) for rows in stage_outputs[2:]
    )
    assert (
        counts_before[None] == counts_after[None] == len(EDGE_CASE_TEXTS)
        and counts_before["dominant"] == 600
    )
    assert (
        150 < counts_after["dominant"] < 250
        and counts_after["src1"] == counts_before["src1"]
    )

    audit_df = corpus_pipeline.write_tokens(
        spark, docs_df, sample_dir, str(tmp_path)
    ).orderBy("start")
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_ids = [
        np.array([*tokenizer.encode(row.text).ids, 0], "<u4")
        for row in stage_outputs[-1]
    ]
    expected = [
        (row.doc_id, len(ids), zlib.crc32(ids))
        for row, ids in zip(stage_outputs[-1], token_ids)
    ]
    assert [
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in audit_df.collect()
    ] == expected
    assert (
        tokenizer.decode(TokenReader(tmp_path.as_uri()).get(10_000)[:-1].tolist())
        == original
    )


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    empty_tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")[:0]
        for name in TABLE_COLUMNS
    }
    assert corpus_pipeline.run(
        spark, override_sample_tables(sample_dir, tmp_path, **empty_tables)
    ).isEmpty()


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    main(["benchmark_leaks", f"--data={sample_dir}", f"--output={tmp_path}/leaks"])
    flagged_df = (
        spark.read.parquet(f"{tmp_path}/leaks").filter("contaminated").select("doc_id")
    )
    docs_df, benchmark_df = (
        read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    matched_df = docs_df.join(
        benchmark_df,
        lower(docs_df.text).contains(lower(benchmark_df.text)),
        "left_semi",
    )
    assert (
        collect_sorted_rows(flagged_df)
        == collect_sorted_rows(matched_df.select("doc_id"))
        != []
    )

"""Tests that token stores match tokenizer output when read with Spark, by key or as raw files."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from meterline.llm.encoding import Encoder
from meterline.llm.perfect_hash import (
    KEY_DTYPE,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from meterline.llm.token_files import TokenReader
from meterline.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, get_tokenizer_path

FRAGMENTS = [
    *" \n\t\0.,'aZ7é漢\xa0\x85 　",
    "'s",
    "'ll",
    "  ",
    "the",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> Encoder:
    loaded_encoder = Encoder.from_file(get_tokenizer_path(request.param))
    assert loaded_encoder.by_word == request.param.startswith("byte")
    return loaded_encoder


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_store_round_trips_all_documents(spark, tmp_path, end_id, id_type):
    rng = random.Random(1)
    store_dir = tmp_path / "a store"
    texts = ["no id", "same id", "same id too", *EDGE_CASE_TEXTS, prose(rng, 50_000)]
    texts += [prose(rng, rng.randrange(60)) for _ in range(300)]
    keys = [(None, 0), (-5, 0), (-5, 1), *[(3 * i, 0) for i in range(len(texts) - 3)]]
    docs_df = documents(spark, texts, [doc_id for doc_id, _ in keys]).withColumn(
        "shard", lit("x")
    )
    manifest = write_token_store(
        docs_df.repartition(4), str(store_dir), get_tokenizer_path(), end_id
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    expected = [[*encoding.ids, end_id] for encoding in encodings]
    shards = [
        np.fromfile(path, id_type) for path in sorted(store_dir.glob("tokens-*.bin"))
    ]
    assert np.concatenate(shards).tolist() == [
        token for ids in expected for token in ids
    ]
    assert (manifest.id_type, manifest.shard_tokens) == (id_type, [*map(len, shards)])

    rows = read_token_store(spark, str(store_dir)).orderBy("start").collect()
    assert [(row.doc_id, row.copy) for row in rows] == keys
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start for row in rows] == np.cumsum([0, *map(len, expected)])[
        :-1
    ].tolist()

    reader = TokenReader(store_dir.as_uri())
    assert [reader.get(*key).tolist() for key in keys] == expected
    assert all(reader.get(3 * i + 1) is None for i in range(200))


def test_duplicate_ids_get_consecutive_copy_numbers_across_shards(spark, tmp_path):
    texts = [f"text {n:03}" for n in range(300)]
    doc_ids = [[None, 7, -n][n % 3] for n in range(300)]
    docs_df = documents(spark, texts, doc_ids)
    manifest = write_token_store(
        docs_df, str(tmp_path), get_tokenizer_path(), 0, order_by=["text"]
    )
    assert min(manifest.shard_tokens) > 0

    keys = [(doc_id, doc_ids[:n].count(doc_id)) for n, doc_id in enumerate(doc_ids)]
    rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.copy) for row in rows] == keys
    reader = TokenReader(tmp_path.as_uri())
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert [tokenizer.decode(reader.get(*key)[:-1].tolist()) for key in keys] == texts


def test_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), get_tokenizer_path(), 0)
    assert read_token_store(spark, str(tmp_path)).count() == 0
    assert TokenReader(tmp_path.as_uri()).get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, ["more"]), str(tmp_path), get_tokenizer_path(), 0
        )


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.frombuffer(
        random.Random(size).randbytes(size * KEY_DTYPE.itemsize), KEY_DTYPE
    )
    slots = compute_slots(keys, find_pilots(keys)[compute_buckets(keys, size)], size)
    assert sorted(slots) == list(range(size))


def test_rejects_duplicate_hash_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.zeros(2, KEY_DTYPE))

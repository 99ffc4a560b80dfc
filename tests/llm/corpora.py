"""Small test corpora. All texts are synthetic, mostly generated from random syllables."""

import os
import random

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.literals import create_literal_df

SYLLABLES = "ba ke li mo nu pra sto vé zi chö da fen gor hu ja wim".split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "!?", "a", "\x00", "😀 漢字 İß", "x" * 3000]


def prose(chance: random.Random, words: int, syllables: list[str] = SYLLABLES) -> str:
    word_syllables = (
        chance.choices(syllables, k=chance.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def perturb_words(chance: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = chance.randrange(len(words) + 1)
        words[index : index + chance.randint(0, 1)] = prose(
            chance, chance.randint(0, 2)
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_literal_df(spark, rows, "doc_id long, text string")


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_component_labels(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels

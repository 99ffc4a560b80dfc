"""Tests for reply trees (checked against leaf-to-root traversal) and chat template round trips.

All messages are synthetic test data.
"""

import math
import random
from statistics import mean

from pyspark.sql.functions import col, lit

from meterline.llm.chat_template import (
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from meterline.llm.reply_trees import (
    to_reply_chains,
    select_best_branches,
    format_reply_trees,
)
from meterline.sources.literals import create_literal_df
from tests.comparison import collect_sorted_rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_best_branches_match_leaf_to_root_traversal(spark):
    rng, messages, expected = random.Random(1), [], []
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (2, 1), (17, 1), (30, 3), (60, 60), (40, 5)]
    ):
        parents = [
            None,
            *(rng.randrange(max(node - lookback, 0), node) for node in range(1, size)),
        ]
        scores = [float(rng.randrange(3)) for _ in range(size)]
        messages += [
            (conv_id, n, parents[n], "user", str(n), scores[n]) for n in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -mean(scores[node] for node in path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(paths[:3], 1):
            expected += [
                (conv_id, branch, turn, str(node)) for turn, node in enumerate(path)
            ]
    branches_df = select_best_branches(
        create_literal_df(spark, messages, MESSAGE_SCHEMA), branches=3
    )
    assert (
        collect_sorted_rows(branches_df.select("conv_id", "branch", "turn", "text"))
        == expected
    )


def test_handles_orphans_cycles_nulls_and_duplicates(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "unscored", math.nan),
        (1, 3, 1, "assistant", "worse", -2.0),
        *[(1, 3, 1, "assistant", "better", -1.0)] * 2,
        *[(2, 1, 2, "user", "cycle", 1.0), (2, 2, 1, "user", "cycle", 1.0)],
        *[
            (2, 3, 2, "user", "below a cycle", 1.0),
            (2, 4, 4, "user", "own parent", 1.0),
        ],
        (None, None, None, None, None, None),
    ]
    messages_df = create_literal_df(spark, messages, MESSAGE_SCHEMA).withColumn(
        "node", lit("mine")
    )
    chats_df = format_reply_trees(messages_df, branches=None)
    prefix = "<|im_start|>user\norphan<|im_end|>\n<|im_start|>assistant\n"
    assert collect_sorted_rows(
        chats_df.select("conv_id", "branch", "branch_score", "formatted")
    ) == [
        (1, 1, -1.0, f"{prefix}better<|im_end|>\n"),
        (1, 2, None, f"{prefix}unscored<|im_end|>\n"),
        (None, 1, None, "<|im_start|>\n<|im_end|>\n"),
    ]
    plan = chats_df._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    rng = random.Random(2)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "\\",
        "$1",
        "%",
        "+é😀",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    chats.append([("assistant", "<" + "\\" * 200_000 + "|")])
    rows = [
        (conv_id, n, *message)
        for conv_id, chat in enumerate(chats)
        for n, message in enumerate(chat)
    ]
    formatted = col("formatted")
    parsed_df = format_conversations(
        create_literal_df(spark, rows, TURN_SCHEMA), ["conv_id"]
    ).withColumns(
        {
            "turns": parse_turns(formatted),
            "learnt": extract_loss_span_texts(formatted, col("loss_spans")),
        }
    )
    for row, chat in zip(parsed_df.orderBy("conv_id").collect(), chats, strict=True):
        assert [tuple(turn) for turn in row.turns] == chat
        assert row.formatted.count("<|") == 2 * len(chat)
        assert row.learnt == [text for role, text in chat if role == "assistant"]
        for span in row.loss_spans:
            span_bytes = row.formatted.encode()[span.byte_start :][: span.byte_length]
            assert row.formatted[span.start :][: span.length] == span_bytes.decode()


def test_loss_mask_can_include_end_of_turn_token(spark):
    turns_df = create_literal_df(
        spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")], TURN_SCHEMA
    )
    chats_df = format_conversations(turns_df, ["conv_id"], learn_end=True)
    (loss_texts,) = chats_df.select(
        extract_loss_span_texts(col("formatted"), col("loss_spans"))
    ).first()
    assert loss_texts == ["hello<|im_end|>"]


def test_reply_chain_keeps_duplicate_rows_and_tied_or_null_turn_numbers(spark):
    rows = [
        (1, None, "user", "e"),
        (1, 9, "user", "d"),
        (1, 2, "user", "b"),
        (1, 2, None, "a"),
    ]
    chain_df = to_reply_chains(
        create_literal_df(spark, [*rows, (1, 2, "user", "b")], TURN_SCHEMA)
    )
    assert collect_sorted_rows(
        select_best_branches(chain_df).select("turn", "text")
    ) == list(enumerate("abbde"))


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(create_literal_df(spark, [], MESSAGE_SCHEMA)).count() == 0

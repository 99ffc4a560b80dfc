r"""A reversible chat template that prevents message text from injecting turns.

    <|im_start|>role\ntext<|im_end|>\n

Every control token begins with `<|`. Escaping adds a backslash wherever `<` and `|` are separated
by zero or more backslashes, and unescaping removes one. Ordinary text is unchanged. Roles are
URL-encoded, so they cannot contain control tokens or line breaks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from meterline.llm.rows import evaluate_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def escape_control_tokens(text: Column) -> Column:
    """Escape the text so that it contains no control tokens."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    """Restore text escaped by `escape_control_tokens`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    keys: Sequence[str],
    loss_role: str = "assistant",
    learn_end: bool = False,
) -> DataFrame:
    """Group turns by `keys` and return each conversation's `formatted` text and `loss_spans`.

    `turns` needs a unique `turn` to order by, a `role` and a `text`; null roles and texts are
    treated as empty. Each `loss_role` turn gets one span covering its text, plus the end token if
    `learn_end` is set. `start` and `length` are in code points; `byte_start` and `byte_length` are
    in UTF-8 bytes.
    """
    role, text = (coalesce(make_valid_utf8(name), lit("")) for name in ("role", "text"))
    header = concat(lit(TURN_START), url_encode(role), lit("\n"))
    rendered = turns.select(
        *keys,
        "turn",
        (role == loss_role).alias("learnt"),
        length(header).alias("header"),
        concat(header, escape_control_tokens(text), lit(f"{TURN_END}\n")).alias(
            "piece"
        ),
    )

    turn_window = Window.partitionBy(*keys).orderBy("turn")
    suffix_length = len("\n") if learn_end else len(f"{TURN_END}\n")
    span_fields = []
    for prefix, size in (("", length("piece")), ("byte_", octet_length("piece"))):
        span_fields.append(
            (F.sum(size).over(turn_window) - size + col("header")).alias(
                f"{prefix}start"
            )
        )
        span_fields.append(
            (size - col("header") - suffix_length).alias(f"{prefix}length")
        )
    ordered_turns = sort_array(collect_list(struct("turn", "piece"))).piece
    return (
        rendered.withColumn("span", when(col("learnt"), struct(*span_fields)))
        .groupBy(*keys)
        .agg(
            concat_ws("", ordered_turns).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, "\n", 2)
        role = url_decode(substr(parts[0], lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"), unescape_control_tokens(parts[1]).alias("text")
        )

    turns = F.filter(split(formatted, rf"\Q{TURN_END}\E\n"), lambda turn: turn != "")
    return transform(turns, parse_turn)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def slice_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substring(data, span.byte_start + 1, span.byte_length),
        )

    span_bytes = evaluate_once(formatted.cast("binary"), slice_spans)
    return transform(
        span_bytes, lambda raw: unescape_control_tokens(raw.cast("string"))
    )

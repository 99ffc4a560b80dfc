"""Extract the best root-to-leaf paths of reply trees as conversations, using only DataFrames.

Paths are traversed by pointer doubling, so a depth of a thousand takes ten self-joins, which carry
only ids and scores. Branches are ranked before they are expanded and texts are joined last, so the
cost scales with the size of a tree rather than the total length of its paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    row_number,
    struct,
    try_divide,
    when,
)

from meterline.llm.chat_template import format_conversations
from meterline.llm.scratch import stored, materialize_with_metric
from meterline.operators.reshape import union_all

BRANCH_COLUMNS = ("conv_id", "branch", "leaf_id", "branch_score")


def select_best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the turns of each conversation's top `branches` paths, or of all paths if None.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. The result has
    `BRANCH_COLUMNS` plus `turn` (zero-based), `role` and `text`. A branch's score is the mean of
    its messages' finite scores, and `branch` is its one-based rank. Unscored branches rank last,
    and ties go to the longer branch and then the lower leaf id.

    A message whose parent is null or missing is a root. Messages whose ancestors form a cycle never
    reach a root and are dropped. Null is a valid conversation or message id. Rows are deduplicated
    on both ids, keeping the greatest by score, parent, role and text.
    """
    score = col("score").cast("double")
    finite_score = when(F.abs(score) < float("inf"), score).alias("score")
    nodes = stored(
        messages.groupBy(_node_key("message_id").alias("node"))
        .agg(F.max(struct(finite_score, "parent_id", "role", "text")).alias("message"))
        .select("node", "message.*")
    )
    jumps = _build_jump_tables(nodes)
    rooted_nodes = union_all(map(_filter_reached_root, jumps))
    leaves = rooted_nodes.join(
        jumps[0].select(col("above").alias("node")).distinct(), "node", "anti"
    )

    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc_nulls_last("branch_score"), desc("steps"), "node.id"
    )
    ranked = leaves.withColumn(
        "branch_score", try_divide("total", "scored")
    ).withColumn("branch", row_number().over(rank_window))
    if branches is not None:
        ranked = ranked.filter(col("branch") <= branches)
    leaf_turns = ranked.selectExpr(
        "branch", "node.id AS leaf_id", "branch_score", "node", "steps - 1 AS turn"
    )
    turns = _with_ancestors(leaf_turns, jumps).join(nodes, "node")
    return turns.select("node.conv_id", *BRANCH_COLUMNS[1:], "turn", "role", "text")


def format_reply_trees(
    messages: DataFrame, branches: int | None = 1, **template_options
) -> DataFrame:
    """Format each branch from `select_best_branches` using `format_conversations`."""
    return format_conversations(
        select_best_branches(messages, branches), BRANCH_COLUMNS, **template_options
    )


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear chains of replies.

    No rows are dropped. Null turns sort last, and ties are broken by role and then text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    return (
        turns.select(
            "conv_id",
            row_number().over(turn_window).alias("message_id"),
            "role",
            "text",
        )
        .withColumn("parent_id", nullifzero(col("message_id") - 1))
        .withColumn("score", lit(None).cast("double"))
    )


def _node_key(message_id_col: str, conv_id_col: str = "conv_id") -> Column:
    return struct(col(conv_id_col).alias("conv_id"), col(message_id_col).alias("id"))


def _filter_reached_root(jumps: DataFrame) -> DataFrame:
    return jumps.filter(isnull("above"))


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table `k` aggregates `2**k` messages from each `node` upwards.

    `above` is the next ancestor. If the path ends within that distance, `above` is null and the
    node is excluded from later tables.
    """
    parent_key = when(isnotnull("parent_id"), _node_key("parent_id", "node.conv_id"))
    children = nodes.select("node", "score", parent_key.alias("parent"))
    # Exclude roots from the join to avoid skew: their null keys would all land in one task.
    linked = children.dropna(subset="parent").join(
        nodes.select(col("node").alias("above")), col("parent") == col("above"), "left"
    )
    table = union_all([linked, children.filter(isnull("parent"))]).selectExpr(
        "node",
        "above",
        "1L AS steps",
        "nvl(score, 0) AS total",
        "nvl2(score, 1L, 0L) AS scored",
    )
    tables, previous_count = [], None
    while True:
        table, unresolved_count = materialize_with_metric(table, count("above"))
        tables.append(table)
        # Each doubling resolves some remaining paths, so an unchanged count means only cycles remain.
        if unresolved_count in (0, previous_count):
            return tables
        previous_count = unresolved_count
        latest_jumps = union_all([table, *map(_filter_reached_root, tables[:-1])])
        table = (
            table.alias("low")
            .join(latest_jumps.alias("high"), expr("low.above = high.node"))
            .selectExpr(
                "low.node",
                "high.above",
                *(
                    f"low.{name} + high.{name} AS {name}"
                    for name in ("steps", "total", "scored")
                ),
            )
        )


def _with_ancestors(turns: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Add a row per ancestor of each `node`, longest jump first. Each join can double the rows."""
    for level, table in reversed(list(enumerate(jumps[:-1]))):
        ancestor = struct(
            col("above").alias("node"), (col("turn") - 2**level).alias("turn")
        )
        node_and_ancestor = array(
            struct("node", "turn"), when(isnotnull("above"), ancestor)
        )
        turns = turns.join(table.select("node", "above"), "node", "left").select(
            *BRANCH_COLUMNS[1:], inline(array_compact(node_and_ancestor))
        )
    return turns

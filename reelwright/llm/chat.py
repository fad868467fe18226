"""Convert reply trees into training conversations with a loss mask.

Each message has a ``tree_id``, a ``message_id`` within that tree, the ``parent_id`` it replies to, a ``score``, a
``role`` and a ``text``. Paths are resolved by pointer doubling, so a thread of n messages needs log2(n) self-joins.
Message text is joined only at the end. No Python runs on the executors.

Each turn is serialized as ``<turn role="ROLE">TEXT</turn>`` on its own line. Characters that could be mistaken for
markup are escaped as XML entities, so any text round-trips exactly.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.columns import make_struct, with_stored
from reelwright.llm.staging import stage
from reelwright.operators.latest import latest_per_key
from reelwright.operators.ranking import rank_all, top_per_group
from reelwright.workspace import Staged

_ROLE_START = '<turn role="'
_TEXT_START = '">'
_TURN_END = "</turn>\n"
# Listed in the order in which the escapes are applied.
_TEXT_ENTITIES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ENTITIES = {**_TEXT_ENTITIES, '"': "&quot;"}


def messages_from_turns(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) to single-branch message trees.

    Each row replies to the previous one, and duplicates are kept. Null turns sort last; ties sort by role, then text.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    ranked, _ = rank_all(rows, [F.asc_nulls_last("turn"), "role", "text"], ["conv_id"])
    return ranked.select(
        F.col("conv_id").alias("tree_id"),
        F.col("position").alias("message_id"),
        F.nullif(F.col("position") - 1, F.lit(0)).alias("parent_id"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )


def format_best_branches(
    messages: DataFrame, max_branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the top ``max_branches`` root-to-leaf paths of each tree as one conversation per path.

    The result has ``tree_id``, ``leaf_id``, ``branch_rank``, ``branch_score`` (the mean score along the path),
    ``n_turns``, ``formatted`` and ``loss_spans``: the zero-based ``start`` and the ``length``, in UTF-8 bytes, of each
    ``trained_role`` text in ``formatted``. Score ties are broken by longer path, then by smaller leaf id.

    A message with a null or missing parent is a root. Messages with a null id, or whose ancestors form a cycle, are
    dropped. Null tree ids form a single tree. Duplicate ids keep the greatest row by parent, score, role and text.
    A null role or text is treated as empty, a null or NaN score as 0, and texts are never truncated. Other columns
    are ignored, and empty input produces empty output.
    """
    normalized = messages.filter(F.col("message_id").isNotNull()).select(
        _node("message_id").alias("node"),
        F.when(F.col("parent_id").isNotNull(), _node("parent_id")).alias("above"),
        F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    levels = _build_ancestor_tables(
        latest_per_key(normalized.select("node", "above", "score"), ["node"])
    )
    leaves = stage(_select_best_leaves(levels, max_branches))
    path_nodes = stage(_expand_branches(leaves.rows, levels[:-1])).replacing(
        leaves, *levels
    )
    return _format_turns(
        path_nodes.rows.join(latest_per_key(normalized, ["node"]), "node"), trained_role
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add ``turns`` (``role``, ``text``) and ``loss_texts``, parsed from only ``formatted`` and ``loss_spans``."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, _TEXT_START, 2)
        role = F.substr(parts[0], F.lit(len(_ROLE_START) + 1))
        return make_struct(
            role=_unescape(role, _ROLE_ENTITIES),
            text=_unescape(parts[1], _TEXT_ENTITIES),
        )

    def extract_span(span: Column) -> Column:
        return _unescape(
            F.substring("loss_texts", span["start"] + 1, span["length"]).cast("string"),
            _TEXT_ENTITIES,
        )

    with_bytes = with_stored(
        conversations, "loss_texts", F.col("formatted").cast("binary")
    )
    turns = F.array_remove(F.split("formatted", _TURN_END), "")
    return with_bytes.withColumns(
        {
            "turns": F.transform(turns, parse_turn),
            "loss_texts": F.transform("loss_spans", extract_span),
        }
    )


def _node(id_column: str) -> Column:
    return make_struct(tree="tree_id", id=id_column)


def _build_ancestor_tables(nodes: DataFrame) -> list[Staged]:
    """Build binary lifting tables, where level k covers up to 2**k messages from each node towards the root.

    ``depth`` and ``score`` are their count and total score. ``above`` is the next ancestor, or null past the root.
    """
    ancestor_columns = [
        F.col("node").alias("above"),
        F.struct("above", "score", "depth").alias("upper"),
    ]
    levels = [stage(nodes.withColumn("depth", F.lit(1)), climbing=F.count("above"))]
    while num_unresolved := levels[-1].metrics["climbing"]:
        current = levels[-1].rows
        joined = current.filter("above is not null").join(
            current.select(*ancestor_columns), "above", "left"
        )
        doubled = joined.selectExpr(
            "node",
            "upper.above",
            "score + coalesce(upper.score, 0)",
            "depth + coalesce(upper.depth, 0)",
        )
        levels.append(
            stage(
                current.filter("above is null").union(doubled),
                climbing=F.count("above"),
            )
        )
        if levels[-1].metrics["climbing"] == num_unresolved:
            # No node reached a root in this iteration, so all unresolved nodes must lead into cycles.
            break
    return levels


def _select_best_leaves(levels: list[Staged], max_branches: int) -> DataFrame:
    parents = levels[0].rows.select(F.col("above").alias("node")).distinct()
    leaves = levels[-1].rows.filter("above is null").join(parents, "node", "left_anti")
    scored = leaves.selectExpr(
        "node.tree tree_id",
        "node.id leaf_id",
        "score / depth branch_score",
        "depth n_turns",
    )
    best = top_per_group(
        scored,
        ["tree_id"],
        [F.desc("branch_score"), F.desc("n_turns"), "leaf_id"],
        max_branches,
    )
    branch = F.struct(
        "tree_id",
        "leaf_id",
        F.col("position").alias("branch_rank"),
        "branch_score",
        "n_turns",
    )
    return best.select(
        branch.alias("branch"),
        _node("leaf_id").alias("node"),
        F.col("n_turns").alias("turn"),
    )


def _expand_branches(leaves: DataFrame, levels: list[Staged]) -> DataFrame:
    """Expand each ``branch`` from its leaf to one row per ``turn``. Level k adds each known node's 2**k-th ancestor.

    Jumps run longest first, and a branch is included only once it is long enough, so work is linear in the turn count.
    """
    endpoints = F.array(
        make_struct(node="node", jumps=F.lit(0)),
        make_struct(node="above", jumps=F.lit(1)),
    )
    path_nodes = leaves.limit(0)
    for power, level in reversed(list(enumerate(levels))):
        new_leaves = leaves.filter(
            F.col("turn").between(2**power + 1, 2 ** (power + 1))
        )
        expanded = (
            path_nodes.union(new_leaves)
            .join(level.rows, "node")
            .select("branch", "turn", F.inline(endpoints))
        )
        path_nodes = expanded.selectExpr(
            "branch", "node", f"turn - jumps * {2**power} as turn"
        ).filter("turn >= 1")
    return path_nodes.union(leaves.filter("turn = 1"))


def _format_turns(turns: DataFrame, trained_role: str) -> DataFrame:
    parts = turns.select(
        "branch",
        "turn",
        (F.col("role") == trained_role).alias("is_trained"),
        F.concat(
            F.lit(_ROLE_START),
            _escape(F.col("role"), _ROLE_ENTITIES),
            F.lit(_TEXT_START),
        ).alias("head"),
        _escape(F.col("text"), _TEXT_ENTITIES).alias("body"),
    )
    length = F.octet_length("body")
    branch_window = Window.partitionBy("branch").orderBy("turn")
    start = (
        F.sum(F.octet_length("head") + length + len(_TURN_END)).over(branch_window)
        - len(_TURN_END)
        - length
    )
    with_spans = parts.withColumn(
        "span",
        F.when(
            F.col("is_trained"), make_struct(start=start.cast("int"), length=length)
        ),
    )
    sorted_turns = F.sort_array(
        F.collect_list(
            make_struct(turn="turn", text=F.concat("head", "body", F.lit(_TURN_END)))
        )
    )
    conversations = with_spans.groupBy("branch").agg(
        F.array_join(sorted_turns["text"], "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )
    return conversations.select("branch.*", "formatted", "loss_spans")


def _escape(text: Column, entities: Mapping[str, str]) -> Column:
    return reduce(
        lambda acc, search: F.replace(acc, F.lit(search), F.lit(entities[search])),
        entities,
        text,
    )


def _unescape(text: Column, entities: Mapping[str, str]) -> Column:
    return _escape(text, {entities[char]: char for char in reversed(entities)})

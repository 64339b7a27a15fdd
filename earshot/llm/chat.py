"""Convert conversations to training examples by prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes a separate example: all earlier turns are its context, and the loss covers only that
reply. A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import fits_broadcast, join_lookup
from earshot.operators.ordering import with_row_number
from earshot.sources.scratch import written

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256


def escape_control_tokens(text: Column) -> Column:
    """Insert an extra backslash between each ``<`` and ``|`` so that ``text`` cannot contain a control token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    """Restore the exact text that was passed to ``escape_control_tokens``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def expand_replies(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example is keyed by ``conv_id`` and ``n_turns``. It has the formatted ``text`` and a loss mask from
    ``loss_start`` to ``loss_end`` (zero-based code points, end exclusive). With ``keep_unanswered``, a conversation
    that does not end in a reply gets an extra example with an empty mask, so that no turn is dropped.

    Nothing is truncated, and no row holds more than ``turns_per_part`` turns. A longer conversation is flagged
    ``in_parts`` and expanded across multiple tasks. Each of its examples is the concatenation of its rows in ``part``
    order, and only the last row has a mask. Output size is quadratic in conversation length.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are ordered
    by ``turn``, nulls last, then by role and text; duplicate rows are kept as separate turns. Other columns are
    ignored, and empty input produces no examples.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1.")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select("conv_id", _null_safe_join_key(), "turn", role, text)
    long_convs = written(
        rows.groupBy("key")
        .agg(F.count("*").alias("total"))
        .filter(F.col("total") > turns_per_part)
    )
    can_broadcast = fits_broadcast(long_convs)

    short_convs = (
        join_lookup(rows, long_convs, ["key"], ["turn", "text"], "anti", can_broadcast)
        .groupBy("conv_id")
        .agg(_collect_sorted_turns())
    )
    short_convs = short_convs.selectExpr("*", "0L AS part", "size(turns) AS total")
    examples = _build_final_parts(
        short_convs, target_role, keep_unanswered, turns_per_part
    ).withColumn("in_parts", F.lit(False))
    if long_convs.isEmpty():
        return examples

    parts = _split_conversations(
        written(
            join_lookup(
                rows, long_convs, ["key"], ["turn", "text"], "inner", can_broadcast
            )
        ),
        turns_per_part,
    )
    final_parts = _build_final_parts(
        parts, target_role, keep_unanswered, turns_per_part
    )
    return examples.unionByName(
        final_parts.unionByName(_build_context_parts(final_parts, parts)).withColumn(
            "in_parts", F.lit(True)
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_end = F.instr(turn, "\n")
        role = F.url_decode(
            F.substr(turn, F.lit(len(TURN_START) + 1), header_end - len(TURN_START) - 1)
        )
        return F.struct(
            role.alias("role"),
            unescape_control_tokens(F.substr(turn, header_end + 1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the examples' texts and loss masks.

    ``n_turns`` and ``turns_sha256`` cover the turns of the longest example, each serialised as role, newline, text
    and newline. ``loss_chars`` and ``loss_sha256`` cover all target text, unescaped and in order.

    Multi-part examples are aggregated per part first. SHA-256 cannot be computed that way, so one copy of a
    conversation must fit in a row.
    """
    target_text = unescape_control_tokens(
        F.expr("substr(text, int(loss_start) + 1, int(loss_end - loss_start))")
    )
    agg_exprs = [
        F.max_by("text", "n_turns").alias("longest"),
        _concat_ordered(target_text, by="n_turns").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count_if(F.col("part") == 0).alias("n_examples"),
    ]
    single_part_stats = (
        examples.filter("NOT in_parts").groupBy("conv_id").agg(*agg_exprs)
    )
    per_part_stats = (
        examples.filter("in_parts").groupBy("conv_id", "part").agg(*agg_exprs)
    )
    multi_part_stats = per_part_stats.groupBy("conv_id").agg(
        *[
            _concat_ordered(F.col(name), by="part").alias(name)
            for name in ("longest", "loss")
        ],
        *[F.sum(name).alias(name) for name in ("formatted_chars", "n_examples")],
    )
    parsed = single_part_stats.unionByName(multi_part_stats).withColumn(
        "turns", parse_turns(F.col("longest"))
    )
    serialised_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialised_turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _null_safe_join_key() -> Column:
    """Wrap ``conv_id`` in a struct so that null ids match in joins."""
    return F.struct("conv_id").alias("key")


def _turn_sort_columns() -> list[Column]:
    return [F.isnull("turn").alias("unnumbered"), *map(F.col, ("turn", "role", "text"))]


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_turn_sort_columns()))).alias("turns")


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.url_encode(turn.role),
        F.lit("\n"),
        escape_control_tokens(turn.text),
        F.lit(TURN_END),
    )


def _concat_ordered(text: Column, by: str) -> Column:
    """Concatenate a group's texts, ordered by the column ``by``. Empty strings are not collected."""
    return F.array_join(
        F.sort_array(
            F.collect_list(F.when(text != "", F.struct(by, text.alias("text"))))
        ).text,
        "",
    )


def _split_conversations(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into chunks of ``turns_per_part`` consecutive ``turns``, numbered from 0 as ``part``."""
    # The range boundaries used for row numbering only balance the load, so they can use truncated text.
    truncated = rows.withColumn("text", F.substring("text", 1, 32))
    numbered = with_row_number(
        rows, "place", _turn_sort_columns(), within=["conv_id"], like=truncated
    )
    return written(
        numbered.groupBy(
            "conv_id", "total", F.expr(f"(place - 1) div {turns_per_part} AS part")
        ).agg(_collect_sorted_turns())
    )


def _build_final_parts(
    parts: DataFrame, target_role: str, keep_unanswered: bool, turns_per_part: int
) -> DataFrame:
    """Build the final row of each example from ``parts``, whose ``total`` is the conversation's turn count."""

    def build_example_end(turn: Column, index: Column) -> Column:
        is_reply = turn.role == target_role
        n_turns = F.col("part") * turns_per_part + index + 1
        target_length = F.when(
            is_reply, F.length(escape_control_tokens(turn.text))
        ).otherwise(0)
        ends_example = is_reply | (F.lit(keep_unanswered) & (n_turns == F.col("total")))
        return F.when(
            ends_example,
            F.struct(
                n_turns.alias("n_turns"),
                (index + 1).alias("held"),
                target_length.alias("trained"),
            ),
        )

    # The optimiser prunes an empty branch through explode but not through inline. Without that pruning, a filter on
    # ``in_parts`` would leave the union in the plan, and short conversations would lose their partitioning.
    return (
        parts.select("*", F.transform("turns", _render_turn).alias("rendered"))
        .select(
            "conv_id",
            "part",
            "rendered",
            F.explode(F.array_compact(F.transform("turns", build_example_end))).alias(
                "ending"
            ),
        )
        .select("conv_id", "part", "rendered", "ending.*")
        .withColumn("text", F.array_join(F.slice("rendered", 1, "held"), ""))
        .withColumn("loss_end", F.length("text").cast("long") - len(TURN_END))
        .selectExpr(
            "conv_id",
            "n_turns",
            "part",
            "text",
            "loss_end - trained AS loss_start",
            "loss_end",
        )
    )


def _build_context_parts(final_parts: DataFrame, parts: DataFrame) -> DataFrame:
    """Build the context rows that precede each example's row in ``final_parts``."""
    # These rows are tiny until they are expanded, so set the partition count explicitly instead of by input size.
    n_partitions = int(
        final_parts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    examples = (
        final_parts.filter("part > 0")
        .select(_null_safe_join_key(), "n_turns", "part")
        .repartition(n_partitions, "key", "n_turns")
    )
    context_keys = examples.withColumn("part", F.expr("explode(sequence(0, part - 1))"))
    part_texts = parts.select(
        _null_safe_join_key(),
        "part",
        F.array_join(F.transform("turns", _render_turn), "").alias("text"),
    )
    context = join_lookup(
        context_keys, written(part_texts), ["key", "part"], ["n_turns"], "inner"
    )
    return context.selectExpr(
        "key.conv_id", "n_turns", "part", "text", "0L AS loss_start", "0L AS loss_end"
    )

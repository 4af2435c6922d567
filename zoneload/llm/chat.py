"""Format conversations for training, treating the chat template as a black box.

The template is rendered incrementally: the first turn, the first two turns, and so on. A turn's span is the text
appended to the previous output. If the previous output is not a prefix of the new one, the template rewrites
history (for example, by dropping earlier reasoning) and the existing span offsets are invalid for the new output.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from zoneload.llm import chatml
from zoneload.llm.text import text_or_empty
from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.ranking import running_totals
from zoneload.operators.reuse import materialize

Turns = Sequence[Mapping[str, str]]
Template = Callable[[Turns], str]

_SPAN_SCHEMA = "struct<role: string, start: long, end: long, content_start: long, content_end: long, in_loss: boolean>"
_EXAMPLES_SCHEMA = f"array<struct<text: string, spans: array<{_SPAN_SCHEMA}>, rewrites_history: boolean>>"
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "content"]


def format_conversations(
    turns_df: DataFrame,
    template: Template = chatml.render,
    *,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 128,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples, normally one per conversation.

    ``template`` maps a list of ``{"role", "content"}`` to text. Each example has ``text`` and ``spans``. A span holds
    the start and end offsets (in code points) of a turn and its content, plus an ``in_loss`` flag for the content.

    Every turn has a span in exactly one example. A conversation produces multiple examples in two cases:

    - It exceeds ``max_turns`` turns. It is ``split`` into parts, indexed by ``part_no``, which separate tasks
      render as independent conversations.
    - The template ``rewrites_history``. The last output before each rewrite is kept, so that every turn is trained
      on in its original context. ``example_no`` indexes these examples within a part.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces no examples.
    """
    examples_type = DataType.fromDDL(_EXAMPLES_SCHEMA)

    def render_batch(parts: pa.Array) -> pa.Array:
        examples = (
            render_incrementally(part.as_py(), template, loss_roles) for part in parts
        )
        return pa.array(examples, to_arrow_type(examples_type))

    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
    return (
        _assign_part_numbers(turns_df, max_turns)
        .groupBy("conv_id", "split", "part_no")
        .agg(
            transform(
                sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
            ).alias("turns")
        )
        .select(
            "*",
            posexplode(arrow_udf(render_batch, examples_type)("turns")).alias(
                "example_no", "example"
            ),
        )
        .select("conv_id", "split", "part_no", "example_no", "example.*")
    )


def render_incrementally(
    turns: Turns, template: Template, loss_roles: Collection[str]
) -> list[dict]:
    """Render one conversation turn by turn and return its training examples."""
    examples, previous, spans = [], "", []
    for n_turns, turn in enumerate(turns, 1):
        current = template(turns[:n_turns])
        content_start, content_end = _find_content_span(
            turns[:n_turns], template, current
        )
        start = len(previous)
        if not current.startswith(previous):
            examples.append({"text": previous, "spans": spans})
            # The end offset of the rewritten history is unknown, so the span excludes this turn's header.
            start, spans = content_start, []
        offsets = {
            "start": start,
            "end": len(current),
            "content_start": content_start,
            "content_end": content_end,
        }
        spans.append(
            {"role": turn["role"], **offsets, "in_loss": turn["role"] in loss_roles}
        )
        previous = current
    examples.append({"text": previous, "spans": spans})
    return [example | {"rewrites_history": len(examples) > 1} for example in examples]


def _find_content_span(
    turns: Turns, template: Template, rendered: str
) -> tuple[int, int]:
    """Return the start and end offsets of the last turn's content in ``rendered``.

    A substring search would fail if the template escapes or trims the content, or if it also occurs in the markup.
    Instead, diff against two probes that replace the content with different letters. The content's first and last
    characters can each match at most one probe.
    """
    probes = [
        template([*turns[:-1], {**turns[-1], "content": letter}]) for letter in "xy"
    ]
    start = min(_common_prefix_length(rendered, probe) for probe in probes)
    suffix_length = min(
        _common_prefix_length(rendered[start:][::-1], probe[start:][::-1])
        for probe in probes
    )
    return start, len(rendered) - suffix_length


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: not left.startswith(right[: i + 1]),
    )


def _assign_part_numbers(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``split`` and ``part_no`` to each turn. Only long conversations are ranked, using a distributed ranking."""
    turns_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("content"),
    )
    turn_counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(
        turn_counts_df.where(col("count") > max_turns).select("long_id")
    )
    size_bytes = long_ids_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    unsplit_columns = {"split": lit(False), "part_no": lit(0).cast("long")}
    if size_bytes is None:
        return turns_df.withColumns(unsplit_columns)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    short_df, long_df = (
        turns_df.join(broadcast_if_small(long_ids_df, size_bytes), is_long, how)
        for how in ("anti", "semi")
    )
    ranked_df = running_totals(long_df, ["conv_id"], _TURN_SORT_COLUMNS, turns=lit(1))
    split_df = ranked_df.withColumns(
        {"split": lit(True), "part_no": floor((col("running_turns") - 1) / max_turns)}
    )
    return short_df.withColumns(unsplit_columns).unionByName(
        split_df.select(*turns_df.columns, *unsplit_columns)
    )

"""Render conversations with a compiled chat template and record the loss mask spans for training."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit, struct

from mirrorlog.llm.arrays import MAX_SLICE_BYTES, map_rows
from mirrorlog.llm.corpus import hint_shuffle_hash, text_or_empty
from mirrorlog.llm.template_compiler import (
    RenderBuffer,
    TurnRenderer,
    compile_template,
    unescape,
)

TAGGED_CONTROL_TOKENS = ("<turn>", "<text>", "</turn>")
TAGGED_TEMPLATE = r"""
{%- for message in messages -%}
    {{- '<turn>' ~ message.role | escape ~ '<text>' -}}
    {%- if message.role == trained_role -%}
        {%- generation -%}{{ message.content | escape }}{%- endgeneration -%}
    {%- else -%}
        {{- message.content | escape -}}
    {%- endif -%}
    {{- '</turn>\n' -}}
{%- endfor -%}
{%- if add_generation_prompt -%}{{ '<turn>' ~ trained_role | escape ~ '<text>' }}{%- endif -%}
"""
LOSS_SPANS_TYPE = "array<struct<start: long, end: long>>"

_TAGGED_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_PARTS_SCHEMA = f"conv_id long, first_turn long, is_whole boolean, text string, loss_spans {LOSS_SPANS_TYPE}"


def tagged_template(
    trained_role: str = "assistant", add_generation_prompt: bool = False
) -> TurnRenderer:
    """Compile the default template, `<turn>role<text>content</turn>`. Lossless escaping prevents turn injection."""
    return compile_template(
        TAGGED_TEMPLATE,
        TAGGED_CONTROL_TOKENS,
        trained_role=trained_role,
        add_generation_prompt=add_generation_prompt,
    )


def parse_tagged_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with the default template into one (role, content) pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TAGGED_TURN.findall(text)
    ]


def format_conversations(
    turns: DataFrame,
    render_turn: TurnRenderer,
    *,
    turns_per_slice: int = 256,
    part_chars: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Render rows (`conv_id`, `turn`, `role`, `text`) to (`conv_id`, `first_turn`, `is_whole`, `text`, `loss_spans`).

    Most conversations produce one row. Long ones are split across tasks in slices of `turns_per_slice` turn numbers,
    and a part also ends after the turn that brings its length to `part_chars`. Concatenating the parts in `first_turn`
    order gives exactly the full rendering. `loss_spans` are end-exclusive code point offsets within each part.

    Every row is a turn, including duplicates. Turns are ordered by number (nulls last), then role, then text. A null
    role or text is treated as empty, null ids form one conversation, and other columns are ignored.
    """
    turn_number = col("turn").cast("long")
    slice_key = struct(
        col("conv_id").cast("long").alias("conv_id"),
        floor(turn_number / turns_per_slice).alias("number"),
    )
    keyed_df = turns.select(
        slice_key.alias("slice"),
        turn_number.alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    # Repartition explicitly to keep each slice in one task regardless of the join strategy.
    joined_df = keyed_df.repartition("slice").join(
        hint_shuffle_hash(_compute_slice_offsets(keyed_df)), "slice", "left"
    )
    sorted_df = joined_df.sortWithinPartitions(
        "slice", asc_nulls_last("turn"), "role", "text"
    )

    def render_parts(sorted_turns: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, turns_before, n_turns), slice_turns in groupby(
            sorted_turns, itemgetter(0, 1, 2)
        ):
            buffer, first_turn = RenderBuffer(), turns_before
            for index, (*_, role, text) in enumerate(slice_turns, turns_before):
                if buffer.length >= part_chars:
                    yield conv_id, first_turn, False, "".join(
                        buffer.pieces
                    ), buffer.spans
                    buffer, first_turn = RenderBuffer(), index
                render_turn(role, text, index, n_turns, buffer)
            yield conv_id, first_turn, first_turn == 0 and index == n_turns - 1, "".join(
                buffer.pieces
            ), buffer.spans

    return map_rows(
        sorted_df.select("slice.conv_id", "turns_before", "length", "role", "text"),
        render_parts,
        _PARTS_SCHEMA,
    )


def _compute_slice_offsets(df: DataFrame) -> DataFrame:
    """Return each slice's turn offset (`turns_before`) and its conversation's total turn count (`length`)."""
    conv_window = Window.partitionBy("slice.conv_id")
    running_total = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("slice.number"))
    )
    counts_df = df.groupBy("slice").count()
    return counts_df.select(
        "slice",
        (running_total - col("count")).alias("turns_before"),
        F.sum("count").over(conv_window).alias("length"),
    )

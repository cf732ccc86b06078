"""Verify that chat formatting is lossless by parsing the rendered output and hashing its contents."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from mirrorlog.llm.arrays import map_rows
from mirrorlog.llm.chat import (
    LOSS_SPANS_TYPE,
    format_conversations,
    parse_tagged_turns,
    tagged_template,
)
from mirrorlog.llm.template_compiler import unescape

_DIGESTS_TYPE = "struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>"


def chat_round_trip(turns: DataFrame, **options: int) -> DataFrame:
    """Render with the default template and return counts and digests of the turns and loss spans per `conv_id`.

    `options` are passed to `format_conversations`. Single-part conversations are parsed in the task that rendered
    them. Only split ones have their text reshuffled and streamed through one task, since hashing is order-dependent.
    """
    parts = map_rows(
        format_conversations(turns, tagged_template(), **options),
        _digest_whole_conversations,
        f"conv_id long, digests {_DIGESTS_TYPE}, first_turn long, text string, loss_spans {LOSS_SPANS_TYPE}",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(
        sorted_parts,
        _digest_split_conversations,
        f"conv_id long, digests {_DIGESTS_TYPE}",
    ).select("conv_id", "digests.*")


def _digest_whole_conversations(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, first_turn, is_whole, text, spans in parts:
        if is_whole:
            yield conv_id, _compute_digests([(text, spans)]), first_turn, None, None
        else:
            yield conv_id, None, first_turn, text, spans


def _digest_split_conversations(parts: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, digests), conv_parts in groupby(parts, itemgetter(0, 1)):
        yield conv_id, digests or _compute_digests(
            (text, spans) for *_, text, spans in conv_parts
        )


def _compute_digests(parts: Iterable[tuple[str, list[dict]]]) -> dict[str, int | str]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for text, spans in parts:
        turns = parse_tagged_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }

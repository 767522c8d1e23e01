"""Convert chat logs to training text using only built-in Spark functions.

A log has one row per event: ``conv_id``, ``seq`` (its order in the conversation), ``turn``
(the message it applies to), ``kind``, ``role`` and ``text``. The event types are:

- ``message``: starts a message with its initial text.
- ``delta``: appends streamed text.
- ``edit`` and ``regenerate``: replace the accumulated text with their own.
- ``delete``: removes the message unless a later event recreates it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    dense_rank,
    floor,
    length,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats a turn as ``start``, role, ``separator``, text, ``end`` and a newline.

    In text, a backslash is escaped as ``\0``, ``start`` as ``\1`` and ``end`` as ``\2``. In roles,
    ``separator`` is also escaped as ``\3``. Escaping is lossless and prevents turn injection.
    """

    start: str = "### "
    separator: str = ": "
    end: str = "</turn>"

    def __post_init__(self) -> None:
        for marker in (self.start, self.separator, self.end):
            if not marker or _ESCAPE in marker or marker[0].isdigit():
                raise ValueError(f"{marker!r} is empty or could be taken for an escape")
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could complete it"
                )

    def _codes(self, is_role: bool) -> list[tuple[Column, Column]]:
        markers = [
            _ESCAPE,
            self.start,
            self.end,
            *([self.separator] if is_role else []),
        ]
        return [(lit(marker), lit(f"{_ESCAPE}{i}")) for i, marker in enumerate(markers)]

    def escape(self, text: Column, is_role: bool = False) -> Column:
        return reduce(lambda acc, pair: replace(acc, *pair), self._codes(is_role), text)

    def unescape(self, text: Column, is_role: bool = False) -> Column:
        codes = reversed(self._codes(is_role))
        return reduce(lambda acc, pair: replace(acc, *reversed(pair)), codes, text)


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log into final messages: ``conv_id``, ``turn``, ``role`` and ``text``.

    Events are partitioned by message and ordered by ``seq``, so a very large conversation is spread
    across many tasks, and only events that contribute to the final text are collected. Duplicate
    events count once. A null ``seq`` sorts first; ties put resets before deltas, then sort by kind
    and text. Null text is treated as empty. The role is the last non-null one, or empty if there is
    none. Events with a null or unknown kind are ignored, as are extra columns. Null ids and turns
    are valid grouping keys. Empty input returns no rows.
    """
    message_window = Window.partitionBy("conv_id", "turn")
    is_delta = col("kind") == "delta"
    text = coalesce("text", lit("")).alias("text")
    valid_events = events.filter(col("kind").isin("delta", *_RESET_EVENT_TYPES))
    valid_events = valid_events.select("conv_id", "turn", "seq", "kind", "role", text)
    ordered_window = message_window.orderBy("seq", is_delta, "kind", "text")
    ranked = valid_events.withColumn("step", dense_rank().over(ordered_window))
    ranked = ranked.withColumn(
        "restart", F.max(when(~is_delta, col("step"))).over(message_window)
    )

    is_final = col("step") >= coalesce("restart", lit(0))
    chunks = sort_array(collect_set(when(is_final, struct("step", "text"))))
    role = F.max(when(col("role").isNotNull(), struct("step", "role")))["role"]
    messages = ranked.groupBy("conv_id", "turn").agg(
        coalesce(role, lit("")).alias("role"),
        array_join(chunks["text"], "").alias("text"),
        bool_or(is_final & (col("kind") == "delete")).alias("is_deleted"),
    )
    return messages.filter(~col("is_deleted")).drop("is_deleted")


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    turns_per_row: int | None = None,
) -> DataFrame:
    """Apply a chat template, returning ``conv_id``, ``part``, ``formatted`` and ``loss_mask``.

    The mask lists the texts of ``trained_role`` as ``(start, stop)`` UTF-8 byte offsets into the
    formatted text. By default, each conversation is one row with part 0. If a conversation may be
    too large for one row, set ``turns_per_row`` to split it by turn number; concatenating the parts
    in order gives the same text. Null turns sort last, ties are broken by role and text, and
    duplicate rows are all rendered. Null roles and texts are treated as empty. Extra columns are
    ignored, and empty input returns no rows.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    prefix = concat(
        lit(template.start), template.escape(role, True), lit(template.separator)
    )
    suffix = f"{template.end}\n"
    part = floor(col("turn") / turns_per_row) if turns_per_row else lit(0).cast("long")
    turns = messages.select(
        "conv_id",
        part.alias("part"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    part_window = Window.partitionBy("conv_id", "part")
    ordered_window = part_window.orderBy(asc_nulls_last("turn"), "role", "text")
    body = template.escape(text)
    turn_bytes = octet_length(prefix) + octet_length(body) + len(suffix.encode())
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = turns.withColumn(
        "stop", F.sum(turn_bytes).over(running_window) - len(suffix.encode())
    )

    rendered = struct("stop", concat(prefix, body, lit(suffix)).alias("written"))
    span = struct((col("stop") - octet_length(body)).alias("start"), "stop")
    return with_offsets.groupBy("conv_id", "part").agg(
        array_join(sort_array(collect_list(rendered))["written"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(when(role == trained_role, span))).alias("loss_mask"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into one unescaped ``(role, text)`` struct per turn."""

    def parse_turn(turn: Column) -> Column:
        content = substr(turn, lit(len(template.start) + 1))
        role = substring_index(content, template.separator, 1)
        text = substr(content, length(role) + len(template.separator) + 1)
        return struct(
            template.unescape(role, True).alias("role"),
            template.unescape(text).alias("text"),
        )

    turns = split(formatted, f"\\Q{template.end}\\E\n")
    return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_masked_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape the spans covered by the loss mask and concatenate them without a separator."""

    def concat_spans(utf8: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start, stop = (span[field].cast("int") for field in ("start", "stop"))
            return template.unescape(
                substr(utf8, start + 1, stop - start).cast("string")
            )

        return array_join(transform(loss_mask, extract_span), "")

    # Wrap in a single-element array so the cast to binary runs once instead of once per span.
    return transform(array(formatted.cast("binary")), concat_spans)[0]

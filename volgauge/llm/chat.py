"""Format conversations as length-limited training windows using only Spark SQL.

Each turn is rendered as ``<|start|>role<|message|>text<|end|>``. Prefix sums of token counts split a conversation into
windows at turn boundaries. Each later window starts with the system turn and as many preceding turns as fit in the
history budget. Each assistant message contributes to the loss once, in the first window that contains it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.llm.frames import integer_divide, text_or_empty, with_prefix_sums

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"
# Chat template markers and special tokens of common tokenizers. All are escaped in formatted roles and texts.
CONTROL_STRINGS = (
    START,
    MESSAGE,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(control[1:]) for control in CONTROL_STRINGS
)
_MARKER_TOKENS = 4
# Limit the work per task: turn numbers per prefix-sum section, and windows per packing chunk.
_TURNS_PER_SECTION = 256
_WINDOWS_PER_CHUNK = 16


@dataclass(frozen=True)
class WindowBudget:
    """Token limits per window: ``tokens`` in total, including up to ``history`` for repeated non-system turns."""

    tokens: int = 1024
    history: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.tokens:
            raise ValueError("The history must be at least 0 and less than the window")


def escape(text: Column) -> Column:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return F.regexp_replace(
        text, rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text exactly."""
    return F.regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def estimate_token_count(text: Column) -> Column:
    """Estimate one token per run of up to four letters or digits, plus one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Pack turns (``conv_id``, ``turn``, ``role``, ``text``) into windows. ``tokens`` can supply exact token counts.

    Output columns are ``conv_id``, ``position`` (token offset of the first new turn), ``text``, ``n_tokens``,
    ``repeated_turns`` (number of leading turns repeated from earlier windows), ``loss_spans`` (zero-based ``start``
    and ``length``, in code points) and ``oversized``. Turns are never truncated or dropped: one that does not fit
    alongside the system turn gets its own window, flagged as oversized. Only a first turn with the role ``system``
    is treated as the system turn.

    Null texts and roles become empty strings, and null ids form one conversation. Null turn numbers sort last, ties
    are broken by role and text, and duplicate rows are kept as separate turns. Other columns are ignored.
    """
    token_count = (
        estimate_token_count(text_or_empty())
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    normalised_turns = turns.select(
        "conv_id",
        "turn",
        F.floor(F.col("turn") / _TURNS_PER_SECTION).alias("section"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        (token_count.cast("long") + _MARKER_TOKENS).alias("tokens"),
    )
    order = [F.asc_nulls_last("turn"), "role", "text"]
    offsets_df = with_prefix_sums(
        normalised_turns, F.col("tokens"), "conv_id", "section", order, "start", "total"
    )
    return _render_windows(
        _pack_windows(_chunk_conversations(offsets_df, budget), budget), budget
    )


def parse_turns(windows: DataFrame) -> DataFrame:
    """Parse each window's text to add its non-repeated ``turns`` (``role`` and ``text``) and its ``loss_texts``."""
    segments = F.split("text", re.escape(START))
    new_turns = F.slice(segments, F.col("repeated_turns") + 2, F.size(segments))
    fields = F.transform(
        new_turns, lambda turn: F.split(turn, f"{re.escape(MESSAGE)}|{re.escape(END)}")
    )
    turns = F.transform(
        fields,
        lambda turn: F.struct(
            unescape(turn[0]).alias("role"), unescape(turn[1]).alias("text")
        ),
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substring("text", span.start + 1, span.length)),
    )
    return windows.withColumns({"turns": turns, "loss_texts": targets})


def _chunk_conversations(offsets_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Split conversations into chunks of sorted turns, each prefixed with the system turn and preceding history."""
    chunk_size = budget.tokens * _WINDOWS_PER_CHUNK
    start = F.col("start")
    is_system = (start == 0) & (F.col("role") == "system")
    needed_until = F.when(is_system, F.col("total") - 1).otherwise(
        start + budget.history
    )
    turn = F.struct(
        start,
        (start + F.col("tokens")).alias("end"),
        is_system.alias("is_system"),
        (F.col("role") == "assistant").alias("is_target"),
        F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE)).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    chunk_ids = F.explode(
        F.sequence(
            integer_divide(start, chunk_size), integer_divide(needed_until, chunk_size)
        )
    )
    exploded_turns = offsets_df.select(
        "conv_id", turn.alias("turn"), chunk_ids.alias("stretch")
    )
    by_chunk = exploded_turns.groupBy(
        "conv_id", (F.col("stretch") * chunk_size).alias("first")
    )
    return by_chunk.agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def _pack_windows(chunks: DataFrame, budget: WindowBudget) -> DataFrame:
    """Greedily pack turns into windows, returning ``conv_id``, ``position`` and ``turns`` for each window."""
    first_turn = F.col("turns")[0]
    system_tokens = F.when(first_turn.is_system, first_turn.end).otherwise(0)
    capacity = budget.tokens - system_tokens

    def update_boundaries(acc: Column, turn: Column) -> Column:
        min_start = F.least(
            turn.start, F.greatest(turn.start - budget.history, turn.end - capacity)
        )
        history_start = F.array_min(
            F.filter(F.col("turns.start"), lambda start: start >= min_start)
        )
        boundary = F.struct(
            turn.start.alias("position"),
            F.greatest(history_start, system_tokens).alias("since"),
        )
        fits = turn.end - F.try_element_at(acc, F.lit(-1)).since <= capacity
        return F.when(fits | (turn.start < F.col("first")), acc).otherwise(
            F.array_append(acc, boundary)
        )

    def build_window(boundary: Column, index: Column) -> Column:
        end = F.coalesce(
            F.get("openings", index + 1).position, F.element_at("turns", -1).end
        )
        window_turns = F.filter(
            "turns",
            lambda turn: turn.is_system | turn.start.between(boundary.since, end - 1),
        )
        return F.struct(
            boundary.position.alias("position"), window_turns.alias("turns")
        )

    empty_boundaries = F.array().cast("array<struct<position: long, since: long>>")
    boundaries_df = chunks.withColumn(
        "openings", F.aggregate("turns", empty_boundaries, update_boundaries)
    )
    return boundaries_df.select(
        "conv_id", F.inline(F.transform("openings", build_window))
    )


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    def update_loss_mask(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.head)
        length = F.length(turn.body)
        updated_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(
            turn.is_target & (turn.start >= F.col("position")), updated_spans
        ).otherwise(acc.spans)
        return F.struct(
            (start + length + len(END)).alias("length"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    loss_mask = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
        update_loss_mask,
    )
    n_tokens = F.aggregate(
        "turns", F.lit(0).cast("long"), lambda acc, turn: acc + turn.end - turn.start
    )
    return windows.select(
        "conv_id",
        "position",
        F.array_join(
            F.transform(
                "turns", lambda turn: F.concat(turn.head, turn.body, F.lit(END))
            ),
            "",
        ).alias("text"),
        n_tokens.alias("n_tokens"),
        F.size(F.filter("turns", lambda turn: turn.start < F.col("position"))).alias(
            "repeated_turns"
        ),
        loss_mask.spans.alias("loss_spans"),
    ).withColumn("oversized", F.col("n_tokens") > budget.tokens)

"""Format conversation pairs for preference training as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wardsight.llm.frames import column_type
from wardsight.llm.ragged import to_list_array, lengths_to_offsets, ranges
from wardsight.llm.strings import slice_batches
from wardsight.llm.tokens import SLICE_BYTES, Encoder, broadcast_encoder

_SECTIONS = ("prompt", "chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    The two special tokens use the first two ids after the tokenizer's vocabulary, so input text cannot inject them.
    The loss mask covers the text and end token of turns whose role is in ``trained_roles``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of ``role, text`` structs as a single string."""

        def render_turn(turn: Column) -> Column:
            return concat(
                lit(self.start),
                turn["role"],
                lit("\n"),
                turn["text"],
                lit(f"{self.end}\n"),
            )

        return array_join(transform(turns, render_turn), "")

    def encode(
        self, conversations: pa.ListArray, encoder: Encoder
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return token ids and loss masks. Roles and texts are encoded separately, so no token spans a mask boundary."""
        turns = conversations.flatten()
        num_turns = len(conversations.flatten())
        roles, texts = (
            turns.field(name).cast(pa.string()) for name in ("role", "text")
        )
        token_ids, offsets = encoder.encode(
            pa.concat_arrays([roles, texts, pa.array(["\n"])])
        )
        token_ids = np.append(token_ids, encoder.vocabulary_size + np.arange(2)).astype(
            np.int32
        )
        offsets = np.append(offsets, offsets[-1] + np.arange(1, 3))
        role_idx, (newline_idx, start_idx, end_idx) = np.arange(
            num_turns
        ), 2 * num_turns + np.arange(3)
        is_trained_role = pc.is_in(
            roles, pa.array(self.trained_roles, pa.string())
        ).to_numpy(zero_copy_only=False)
        segments = np.column_stack(
            np.broadcast_arrays(
                start_idx,
                role_idx,
                newline_idx,
                num_turns + role_idx,
                end_idx,
                newline_idx,
            )
        ).ravel()
        loss_mask = np.outer(
            is_trained_role, [False, False, False, True, True, False]
        ).ravel()
        lengths = np.diff(offsets)[segments]
        row_offsets = lengths_to_offsets(lengths)[
            6 * lengths_to_offsets(conversations.value_lengths().to_numpy())
        ]
        return to_list_array(
            row_offsets, token_ids[ranges(offsets[segments], lengths)]
        ), to_list_array(row_offsets, np.repeat(loss_mask, lengths))


def format_preferences(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Split each conversation pair at its first differing turn, then render and tokenize the three sections.

    ``turns`` has ``pair_id, is_chosen, turn, role, text``. The result has ``pair_id``, ``part``, ``n_prompt_turns``,
    the strings ``prompt``, ``chosen`` and ``rejected``, their ``*_ids``, and ``chosen_mask`` and ``rejected_mask``.
    Concatenating the prompt and a completion reproduces that conversation exactly, both as text and as token ids.

    A pair whose turn numbers are all in ``[0, turns_per_row)`` produces one row, with ``part`` 0. Longer pairs span
    multiple rows to avoid collecting an entire conversation; concatenate a section in ``part`` order to rebuild it.

    A turn with a null ``is_chosen`` belongs to both sides. Null text is treated as empty, a null role becomes
    ``unknown`` and a null turn number sorts first; null pair ids form one pair. Duplicate rows are removed, and distinct
    turns with the same number are ordered by role and text. A side that is missing, or a prefix of the other, has an
    empty completion. Other columns are ignored, and empty input produces empty output.
    """
    get_encoder = broadcast_encoder(turns.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES, *_SECTIONS):
            result = batch.drop_columns([f"{section}_turns" for section in _SECTIONS])
            for section in _SECTIONS:
                token_ids, loss_mask = template.encode(
                    batch[f"{section}_turns"], get_encoder()
                )
                result = result.append_column(
                    f"{section}_ids", token_ids
                ).append_column(f"{section}_mask", loss_mask)
            yield result.drop_columns("prompt_mask")

    rendered = split_at_divergence(turns, turns_per_row).select(
        "*",
        size("prompt_turns").alias("n_prompt_turns"),
        *(
            template.render(col(f"{section}_turns")).alias(section)
            for section in _SECTIONS
        ),
    )
    return rendered.mapInArrow(
        tokenize_batches,
        f"pair_id {column_type(rendered, 'pair_id')}, part long, n_prompt_turns int, "
        "prompt string, chosen string, rejected string, prompt_ids array<int>, "
        "chosen_ids array<int>, chosen_mask array<boolean>, rejected_ids array<int>, rejected_mask array<boolean>",
    )


def split_at_divergence(turns: DataFrame, turns_per_row: int = 1024) -> DataFrame:
    """Return ``pair_id, part`` and the unrendered arrays ``prompt_turns``, ``chosen_turns`` and ``rejected_turns``."""
    part = floor(coalesce("turn", lit(0)) / turns_per_row)
    message = expr("struct(turn, nvl(role, 'unknown') AS role, nvl(text, '') AS text)")
    keyed_turns = turns.select(
        struct("pair_id", part.alias("part")).alias("key"),
        "is_chosen",
        message.alias("message"),
    )

    def collect_messages(is_chosen: bool) -> Column:
        messages = collect_set(
            when(~col("is_chosen").eqNullSafe(not is_chosen), col("message"))
        )
        return transform(
            sort_array(messages), lambda message: message.dropFields("turn")
        )

    parts = keyed_turns.groupBy("key").agg(
        collect_messages(True).alias("chosen"),
        collect_messages(False).alias("rejected"),
    )
    # Pass only one flag per part through the per-pair window, rather than the messages themselves.
    preceding_window = (
        Window.partitionBy("key.pair_id")
        .orderBy("key.part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    divergence_flags = parts.select(
        "key",
        bool_or(col("chosen") != col("rejected"))
        .over(preceding_window)
        .alias("forked"),
    )
    turn_matches = array_append(
        zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right)),
        False,
    )
    common_prefix_length = (
        when(col("forked"), 0)
        .otherwise(array_position(turn_matches, False) - 1)
        .cast("int")
    )
    return (
        parts.join(divergence_flags.filter("forked"), "key", "left")
        .withColumn("shared", common_prefix_length)
        .selectExpr(
            "key.*",
            "slice(chosen, 1, shared) AS prompt_turns",
            "slice(chosen, shared + 1, size(chosen)) AS chosen_turns",
            "slice(rejected, shared + 1, size(rejected)) AS rejected_turns",
        )
    )

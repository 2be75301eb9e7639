"""Format chosen/rejected conversation pairs as examples for preference training."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.llm.frames import let, cumulative_sums, with_struct_fields

SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """Template that renders a turn as ``opening + role + separator + text + closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the shared prompt, completions and loss masks for ``chosen``/``rejected`` pairs.

    Both input columns are arrays of ``role, text`` structs. ``prompt`` is their longest common
    prefix of whole turns, rendered once, and ``n_prompt_turns`` is its turn count. For each side,
    ``<side>_completion`` renders the remaining turns, and ``<side>_mask`` lists the ``start, end``
    code point offsets of the spans to train on: the text and closing marker of each turn with the
    trained role. Masks are computed from lengths, so template markers inside a text cannot shift
    them. ``is_trainable`` is true if both masks are non-empty.

    A null conversation is treated as empty, and turns are compared with null-safe equality. A null
    text is rendered as an empty string, and a null role as the unknown role. Identical
    conversations have empty completions. Does not shuffle.
    """

    def split_prompt(conversations: Column) -> Column:
        turn_matches = F.zip_with(
            conversations[0],
            conversations[1],
            lambda left, right: left.eqNullSafe(right),
        )
        n_shared = (
            F.array_position(F.array_append(turn_matches, False), False) - 1
        ).cast("int")
        return let(n_shared, lambda n: build_example(conversations, n))

    def build_example(conversations: Column, n_shared: Column) -> Column:
        prompt = _render_turns(F.slice(conversations[0], 1, n_shared), template)
        fields = [n_shared.alias("n_prompt_turns"), prompt.alias("prompt")]
        for i, side in enumerate(SIDES):
            completion_turns = F.slice(
                conversations[i], n_shared + 1, F.size(conversations[i])
            )
            fields.append(
                _render_turns(completion_turns, template).alias(f"{side}_completion")
            )
            fields.append(
                _loss_mask_spans(completion_turns, template).alias(f"{side}_mask")
            )
        return F.struct(*fields)

    normalized = F.array(*(_normalize_turns(F.col(side)) for side in SIDES))
    has_masks = (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    return with_struct_fields(pairs, let(normalized, split_prompt)).withColumn(
        "is_trainable", has_masks
    )


def format_preference_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply :func:`format_preferences` to rows of ``pair_id, side, turn, role, text``.

    Returns one row per ``pair_id``; prompts are never truncated. Turns are deduplicated before the
    shuffle, so a task collects only the distinct turns that the output row renders.

    Rows whose ``side`` is not ``chosen`` or ``rejected`` are ignored, as are extra columns. Turns
    are ordered by ``turn``, then by role and text, nulls first. Duplicate rows count once, and a
    null ``pair_id`` forms its own group.
    """

    def collect_conversation(side: str) -> Column:
        side_turns = F.collect_set(
            F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        )
        return F.sort_array(side_turns).alias(side)

    pairs = turns.filter(F.col("side").isin(*SIDES)).groupBy("pair_id")
    return format_preferences(
        pairs.agg(*map(collect_conversation, SIDES)), template
    ).drop(*SIDES)


def _normalize_turns(turns: Column) -> Column:
    """Keep only each turn's ``role`` and ``text``, and replace a null array with an empty one."""

    def select_fields(turn: Column) -> Column:
        return F.struct(turn["role"].alias("role"), turn["text"].alias("text"))

    return F.coalesce(F.transform(turns, select_fields), F.array())


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    role = F.coalesce(turn["role"], F.lit(template.unknown_role))
    header = F.lit(template.opening), role, F.lit(template.separator)
    return F.concat_ws("", *header, turn["text"], F.lit(template.closing))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(
        F.transform(turns, lambda turn: _render_turn(turn, template)), ""
    )


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def to_span(turn: Column, end: Column) -> Column:
        start = (
            end - len(template.closing) - F.length(F.coalesce(turn["text"], F.lit("")))
        )
        is_trained = turn["role"] == template.trained_role
        return F.when(is_trained, F.struct(start.alias("start"), end.alias("end")))

    end_offsets = cumulative_sums(
        F.transform(turns, lambda turn: F.length(_render_turn(turn, template)))
    )
    return F.array_compact(F.zip_with(turns, end_offsets, to_span))

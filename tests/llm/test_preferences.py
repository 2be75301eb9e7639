"""Test preference formatting against a plain Python reference. All conversations are synthetic."""

import itertools
import operator
import random

import pytest

from tallymesh.llm.preferences import (
    ChatTemplate,
    format_preference_turns,
    format_preferences,
)
from tests.llm.corpora import assert_no_python_udfs
from tests.support.rows import assert_same_rows, create_df

TURNS_SCHEMA = "pair_id BIGINT, side STRING, turn BIGINT, role STRING, text STRING"
CONVERSATION_TYPE = "ARRAY<STRUCT<role: STRING, text: STRING>>"
PAIRS_SCHEMA = (
    f"chosen {CONVERSATION_TYPE}, rejected {CONVERSATION_TYPE}, PROMPT INT, _work0 INT"
)
SIMPLE_TEMPLATE = ChatTemplate(opening="<", separator=">", closing=";")


def render(turns):
    text, mask = "", []
    for role, content in turns:
        text = f"{text}<{role or 'unknown'}>"
        content = content or ""
        if role == "assistant":
            mask.append((len(text), len(text) + len(content) + 1))
        text += f"{content};"
    return text, mask


def test_prompt_is_rendered_once_and_loss_mask_covers_only_assistant_turns(spark):
    user_turn = ("user", "Hi")
    rows = [
        (
            [user_turn, ("assistant", "Héllo")],
            [user_turn, ("assistant", "No"), ("user", "Oh")],
            1,
            2,
        )
    ]
    example = format_preferences(create_df(spark, PAIRS_SCHEMA, rows)).first()
    assert example.prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert (
        example.chosen_completion[slice(*example.chosen_mask[0])] == "Héllo<|im_end|>\n"
    )
    assert example.rejected_mask == [(22, 35)]
    assert example.is_trainable and example["_work0"] == 2


def test_matches_reference_on_random_edge_case_and_long_conversations(spark):
    rng = random.Random(11)

    def generate_turns(limit):
        roles = ["user", "assistant", None]
        texts = ["a", "A", "", None, "🙂<assistant>;"]
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(limit))
        ]

    pairs = [
        (prefix + generate_turns(4), prefix + generate_turns(4))
        for prefix in (generate_turns(4) for _ in range(300))
    ]
    pairs += [
        (None, None),
        ([], generate_turns(4)),
        (None, [("assistant", "x" * 500_000)]),
    ]
    pairs += [([("assistant", "a")] * 20_000, [("assistant", "a")] * 5)]
    result = format_preferences(create_df(spark, PAIRS_SCHEMA, pairs), SIMPLE_TEMPLATE)
    assert_no_python_udfs(result)
    rows = result.collect()
    assert len(rows) == len(pairs)
    for row in rows:
        sides = [turns or [] for turns in row[:2]]
        n_shared = len(list(itertools.takewhile(bool, map(operator.eq, *sides))))
        assert (row.n_prompt_turns, row.prompt) == (
            n_shared,
            render(sides[0][:n_shared])[0],
        )
        assert (row.chosen_completion, row.chosen_mask) == render(sides[0][n_shared:])
        assert (row.rejected_completion, row.rejected_mask) == render(
            sides[1][n_shared:]
        )
        assert row.is_trainable == bool(row.chosen_mask and row.rejected_mask)


def test_turn_ordering_handles_ties_nulls_and_duplicates(spark):
    rows = [(1, "chosen", 10, "user", "c"), (1, "chosen", 2, "user", "b")] * 2
    rows += [(1, "chosen", 2, "user", "a"), (1, "chosen", None, None, None)]
    rows += [
        (None, "rejected", 0, "user", "d"),
        (2, None, 0, "user", "e"),
        (2, "x", 0, "user", ""),
    ]
    examples = format_preference_turns(
        create_df(spark, f"{TURNS_SCHEMA}, chosen STRING", rows), SIMPLE_TEMPLATE
    )
    assert_same_rows(
        examples.select("pair_id", "chosen_completion", "rejected_completion"),
        [(1, "<unknown>;<user>a;<user>b;<user>c;", ""), (None, "", "<user>d;")],
    )


@pytest.mark.parametrize("n_shared", [2049, 7000])
def test_long_conversation_produces_one_row_with_full_prompt(cramped, n_shared):
    chosen = [("assistant", str(i)) for i in range(n_shared + 1)]
    rejected = [*chosen[:n_shared], ("assistant", "fork")]
    rows = [(7, "chosen", 0, "user", "short")]
    for side, turns in {"chosen": chosen, "rejected": rejected}.items():
        rows += [(None, side, 3 * i, *turn) for i, turn in enumerate(turns)] * 2
    result = format_preference_turns(
        create_df(cramped, TURNS_SCHEMA, rows), SIMPLE_TEMPLATE
    )
    assert_no_python_udfs(result)
    long_row, short_row = result.orderBy("pair_id").collect()
    completions = *render(chosen[n_shared:]), *render(rejected[n_shared:])
    assert long_row == (
        None,
        n_shared,
        render(chosen[:n_shared])[0],
        *completions,
        True,
    )
    assert short_row.chosen_completion == "<user>short;"


def test_empty_input_produces_no_examples(spark):
    assert format_preference_turns(create_df(spark, TURNS_SCHEMA, [])).isEmpty()

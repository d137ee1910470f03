"""The chats in these tests are made up."""

from itertools import product

import pytest

from gridload.llm import chatrepair
from gridload.llm.chatrepair import ASSISTANT, IMPOSSIBLE, START, arrival, ending, label_cost, repaired_chats, repaired_roles


def cost(given, chosen):
    total, before = 0, START
    for old, new in zip(given, chosen):
        total += label_cost(old, new) + arrival(before, new)[0]
        before = new
    return total + ending(before)[0]


@pytest.mark.parametrize("given", list(product(["system", "user", "assistant", None], repeat=4)))
def test_repair_is_the_cheapest_of_all_labellings(given):
    best = min(cost(given, chosen) for chosen in product((1, 2, 3), repeat=len(given)))
    assert cost(given, repaired_roles(START, list(given))) == best < IMPOSSIBLE


def rendered(found, chat):
    return "".join(r.rendered for r in sorted(found, key=lambda r: r.message) if r.conv_id == chat)


CHATS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
    (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "assistant", "c <|end|>"),
    (3, 0, "assistant", "first"),
    (4, 0, " User ", None), (4, None, "tool", "x"), (4, None, "tool", "x"),
    (None, 0, None, None),
]


def test_rendering_nulls_and_repeats(spark):
    found = repaired_chats(spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(CHATS)
    assert rendered(found, 1) == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n"
    assert rendered(found, 2) == "<|user|>\na\nb<|end|>\n<|assistant|>\nc < |end|><|end|>\n"
    assert rendered(found, 3) == "<|user|>\n<|end|>\n<|assistant|>\nfirst<|end|>\n"
    assert rendered(found, 4) == "<|user|>\n\nx<|end|>\n<|assistant|>\nx<|end|>\n"


def test_a_chat_cut_between_tasks_is_repaired_as_a_whole(spark):
    roles = [("user", "assistant", "system", "user", None)[(i * i) % 5] for i in range(400)]
    rows = [(7, i, role, str(i)) for i, role in enumerate(roles)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    enabled = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = sorted(repaired_chats(frame).collect(), key=lambda r: r.message)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", enabled)
    assert [r.turn for r in found] == list(range(400))
    chosen = [chatrepair.ROLES[r.role] for r in found]
    assert cost(roles, chosen) == cost(roles, repaired_roles(START, roles))
    assert found[-1].rendered.endswith(chatrepair.CLOSE) and chosen.count(ASSISTANT) > 0


def test_empty_table(spark):
    assert repaired_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

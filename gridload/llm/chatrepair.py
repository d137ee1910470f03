"""Chat formatting with role repair at the least cost.

A chat a model can learn from has at most one system message, first, and then
user and assistant messages in turn, the assistant's last.  A recorded chat
may break this.  Dynamic programming over the roles finds the cheapest way to
make it legal: merging a message into the one before, giving it another role,
or putting in an empty message.  The repaired chat is then rendered.

Chats are sorted across tasks and cut where a task's share ends.  What a share
of a cut chat costs between any two roles is a small table, and such tables
combine, so a chat of any length is repaired exactly without ever being in one
task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.staging import materialise

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: name for name, state in ROLES.items()}

MERGE_COST = 2
RELABEL_COST = 3
UNKNOWN_ROLE_COST = 1
EMPTY_COST = 4
IMPOSSIBLE = 10**12

#: Opening, closing and joining text of messages; the opening mark in a text is broken up.
OPEN, CLOSE, JOIN = "<|{}|>\n", "<|end|>\n", "\n"


def arrival(before: int, role: int) -> tuple[int, str, list[int]]:
    """Cost, action and empty messages needed to let ``role`` speak after ``before``."""
    if before == role:
        return MERGE_COST, "merge", []
    if role == SYSTEM:
        return (0, "keep", []) if before == START else (IMPOSSIBLE, "keep", [])
    if role == USER or before == USER:
        return 0, "keep", []
    return EMPTY_COST, "keep", [USER]


def ending(last: int) -> tuple[int, list[int]]:
    """Cost and empty messages needed to end a chat after ``last``."""
    return {ASSISTANT: (0, []), USER: (EMPTY_COST, [ASSISTANT])}.get(last, (2 * EMPTY_COST, [USER, ASSISTANT]))


STEPS = [[arrival(before, role)[0] for role in range(4)] for before in range(4)]


def label_cost(given: str | None, role: int) -> int:
    known = ROLES.get((given or "").strip().lower())
    return UNKNOWN_ROLE_COST if known is None else RELABEL_COST * (known != role)


def costs_from(entry: int, roles: list[str | None]) -> tuple[list[int], list[list[int]]]:
    """Least cost of ending the messages in each role when ``entry`` spoke before, and the way back."""
    costs = [0 if state == entry else IMPOSSIBLE for state in range(4)]
    back = []
    for given in roles:
        found = [min(range(4), key=lambda before: (costs[before] + STEPS[before][role], before)) for role in range(4)]
        back.append(found)
        costs = [IMPOSSIBLE] + [
            min(IMPOSSIBLE, costs[found[role]] + STEPS[found[role]][role] + label_cost(given, role)) for role in range(1, 4)
        ]
    return costs, back


def repaired_roles(entry: int, roles: list[str | None], last: int | None = None) -> list[int]:
    """The role of each message in the cheapest repair; ``last`` fixes the final one, else the chat ends here."""
    costs, back = costs_from(entry, roles)
    state = last if last is not None else min(range(1, 4), key=lambda s: (costs[s] + ending(s)[0], -s))
    out = []
    for found in reversed(back):
        out.append(state)
        state = found[state]
    return out[::-1]


def chats_of(table: pa.Table) -> dict[str, list[dict]]:
    chats: dict[str, list[dict]] = {}
    for row in table.sort_by("position").to_pylist():
        chats.setdefault(row["chat"], []).append(row)
    return chats


SHARE_COSTS = pa.schema([("chat", pa.string()), ("share", pa.int32()), ("costs", pa.list_(pa.int64()))])
JOINTS = pa.schema([("chat", pa.string()), ("share", pa.int32()), ("entry", pa.int32()), ("exit", pa.int32())])
RENDERED = pa.schema([("position", pa.int64()), ("new_role", pa.string()), ("action", pa.string()), ("rendered", pa.string())])


def share_costs(table: pa.Table) -> pa.Table:
    """Costs between any two roles (row by row) of the first and last chat of one task's share."""
    chats = chats_of(table)
    rows = [
        {"chat": chat, "share": chats[chat][0]["share"], "costs": [c for entry in range(4) for c in costs_from(entry, [m["role"] for m in chats[chat]])[0]]}
        for chat in dict.fromkeys([next(iter(chats)), next(reversed(chats))])
    ]
    return pa.Table.from_pylist(rows, SHARE_COSTS)


def joints(table: pa.Table) -> pa.Table:
    """For a cut chat, the roles in which its cheapest repair enters and leaves each share."""
    shares = table.sort_by("share").to_pylist()
    if len(shares) < 2:
        return JOINTS.empty_table()
    costs, back = [0, IMPOSSIBLE, IMPOSSIBLE, IMPOSSIBLE], []
    for share in shares:
        between = share["costs"]
        found = [min(range(4), key=lambda entry: (costs[entry] + between[4 * entry + role], entry)) for role in range(4)]
        back.append(found)
        costs = [min(IMPOSSIBLE, costs[found[role]] + between[4 * found[role] + role]) for role in range(4)]
    state, rows = min(range(1, 4), key=lambda s: (costs[s] + ending(s)[0], -s)), []
    for share, found in zip(reversed(shares), reversed(back)):
        final = share is shares[-1]
        rows.append({"chat": share["chat"], "share": share["share"], "entry": found[state], "exit": None if final else state})
        state = found[state]
    return pa.Table.from_pylist(rows, JOINTS)


def rendered_share(table: pa.Table) -> pa.Table:
    """Repair and render every chat of one task's share."""
    rows = []
    for messages in chats_of(table).values():
        before = messages[0]["entry"] or START
        last = messages[0]["exit"]
        for message, role in zip(messages, repaired_roles(before, [m["role"] for m in messages], last)):
            _, action, empty = arrival(before, role)
            text = (message["text"] or "").replace("<|", "< |")
            close = "" if before == START else CLOSE
            opened = JOIN if action == "merge" else close + empties(empty) + OPEN.format(NAMES[role])
            if action == "keep" and ROLES.get((message["role"] or "").strip().lower()) != role:
                action = "relabel"
            rows.append({"position": message["position"], "new_role": NAMES[role], "action": action, "rendered": opened + text})
            before = role
        if last is None:
            rows[-1]["rendered"] += CLOSE + empties(ending(before)[1])
    return pa.Table.from_pylist(rows, RENDERED)


def empties(roles: list[int]) -> str:
    return "".join(OPEN.format(NAMES[role]) + CLOSE for role in roles)


def repaired_chats(
    conversations: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per message: chat, turn, ``message`` (its place), role, action and rendered text.

    The rendered texts of a chat, put together by ``message``, are the whole
    chat; empty messages that were put in belong to the message they stand
    before, or to the last one.  Messages are ordered by turn, then role and
    text; a null turn comes last, and repeated rows are separate messages.  A
    null text is empty, a null or unknown role is open to any, and messages
    without a chat id form one chat.  An empty table gives no rows.
    """
    messages = conversations.select(
        F.col(chat).alias("chat_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    ).withColumn("chat", F.coalesce(F.col("chat_id").cast("string"), F.lit("")))
    order = ["chat", F.asc_nulls_last("turn"), F.asc("role"), F.xxhash64("text"), F.asc("text")]
    sorted_messages = materialise(
        messages.repartitionByRange(*order[:4])
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("share"), F.monotonically_increasing_id().alias("position")),
        "sorted-messages",
    )
    slim = sorted_messages.select("chat", "share", "position", "role")
    borders = slim.groupBy("share").applyInArrow(share_costs, "chat string, share int, costs array<long>")
    cut = materialise(borders.groupBy("chat").applyInArrow(joints, "chat string, share int, entry int, exit int"), "cut-chats")
    repaired = (
        sorted_messages.join(cut, ["chat", "share"], "left")
        .select("share", "chat", "position", "role", "text", "entry", "exit")
        .groupBy("share")
        .applyInArrow(rendered_share, "position long, new_role string, action string, rendered string")
    )
    return sorted_messages.select("chat_id", "turn", "position").join(repaired, "position").select(
        F.col("chat_id").alias(chat),
        F.col("turn").alias(turn),
        F.col("position").alias("message"),
        F.col("new_role").alias(role),
        "action",
        "rendered",
    )

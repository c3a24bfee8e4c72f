import random

from selleratlas.llm import chat_snapshots
from selleratlas.llm.chat_snapshots import format_chats

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def brute_force(rows):
    chats = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            chats.setdefault(conv, set()).add((-1 if turn is None else turn, role or "", text or ""))
    chats = {conv: sorted(turns) for conv, turns in chats.items()}
    kept = {}
    for conv, turns in chats.items():
        later = (o for o, other in chats.items() if o != conv and other[: len(turns)] == turns and (len(other) > len(turns) or o < conv))
        if not any(later):
            kept[conv] = "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in turns)
    return kept


def test_keeps_longest_versions(spark, monkeypatch):
    # Made-up chats: snapshots of a few dialogues, cut at random turns.
    monkeypatch.setattr(chat_snapshots, "PART_TURNS", 4)
    draw = random.Random(3)
    full = [[(i, draw.choice(["user", "assistant"]), f"line {draw.randrange(4)}") for i in range(draw.randint(1, 14))] for _ in range(12)]
    rows = []
    for conv in range(60, 0, -1):
        source = draw.choice(full)
        rows += [(conv, *turn, "x") for turn in source[: draw.randint(1, len(source))]]
    rows += rows[:9] + [(None, 0, "user", "nobody", "x"), (70, None, "user", "first", "x"), (70, 0, None, None, "x")]
    found = {}
    for r in sorted(format_chats(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.conv_id, r.part)):
        found[r.conv_id] = found.get(r.conv_id, "") + r.text
    assert found == brute_force(rows)


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_and_empty_roles_are_alike(spark):
    # Made-up chats: the first turn is logged twice, once without a role.
    rows = [(1, 0, None, "hi", "x"), (1, 0, "", "hi", "x"), (2, 0, None, "bye", "x"), (2, 0, "", "bye", "x")]
    found = {r.conv_id: r.text for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute_force(rows) and len(found) == 2

"""Conversation repair and chat formatting; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from townstamp.llm import chat, turns
from townstamp.llm.common import digests_in_order

TURNS = "conv_id long, turn long, role string, text string, place string, edits int"


def turns_of(spark, rows):
    """Turns with two more columns, whose names the operator uses for results."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)


def cheapest(rows):
    """Faults, cost, initials of the edits and turns left, by trying the cheapest edits first; rows: (role, text) in order."""
    seen, faults = set(), []
    for row in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", row[1])
        faults.append("blank" if not ink else "duplicate" if row in seen else None if ink[-1] in ".!?" else "truncated")
        seen.add(row)
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    heap, done = [(0, "", "", 0, ())], set()
    while heap:
        cost, edits, state, i, left = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            return faults, cost, edits, left
        new = [role for role in ("user", "assistant") if (state, role[0]) in follows]
        for role in new:
            heapq.heappush(heap, (cost + 2, edits + "I", role[0], i, left + ((role, ""),)))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, edits + "D", state, i + 1, left))
            if faults[i] in (None, "truncated"):
                role, text = rows[i]
                cost += faults[i] == "truncated"
                if (state, role[:1]) in follows:
                    heapq.heappush(heap, (cost, edits + "K", role[0], i + 1, left + ((role, text),)))
                for role in new:
                    heapq.heappush(heap, (cost + 2, edits + "R", role[0], i + 1, left + ((role, text),)))


@pytest.mark.parametrize("longest", [6, 150])
def test_repairs_are_the_cheapest(spark, longest):
    """Also where one conversation is far longer than the others and so is cut into blocks."""
    r = random.Random(longest)
    texts = ["One.", "Two!", "Three", "four", " ", "", "\n\t", "Five? ", "Six.\n"]
    given = {}
    for conv in range(40):
        length = longest if conv == 7 else r.randint(1, 6)
        said = texts if length < 10 else texts + [f"Line {i}." for i in range(200)]
        given[conv] = [(turn, r.choice(["user", "assistant", "assistant", "system", "tool"]), r.choice(said)) for turn in range(length)]
    rows = [(conv, *row) for conv, said in given.items() for row in said]
    r.shuffle(rows)
    edited = turns.repair(turns_of(spark, rows).repartition(5)).persist()
    got = {c: [] for c in given}
    for row in edited.withColumn("cost", turns.costs(edited)).orderBy("place").collect():
        got[row.conv_id].append(row)
    left = {c: [] for c in given}
    for row in turns.repaired(edited).orderBy("place", "nth").collect():
        left[row.conv_id].append((row.role, row.text))
    initials = str.maketrans("uaUA", "IIRR")
    for conv, said in given.items():
        faults, cost, edits, after = cheapest([row[1:] for row in said])
        assert [x.fault for x in got[conv]] == faults
        assert ("".join(x.edits for x in got[conv]).translate(initials), sum(x.cost for x in got[conv])) == (edits, cost)
        assert left[conv] == list(after)


def test_odd_turns_are_repaired(spark):
    """Nulls count as one space, rows without a conversation are one, long texts and empty tables pass."""
    rows = [(None, 1, "user", "Hello."), (None, None, None, "Who?"), (None, 2, "assistant", None), (3, 5, "user", "a " * 300_000 + "."), (3, 5, "assistant", "b.")]
    edited = turns.repair(turns_of(spark, rows))
    got = [(x.conv_id, x.role, x.fault, x.edits) for x in edited.orderBy("place").collect()]
    assert got == [
        (None, " ", None, "U"), (None, "user", None, "A"), (None, "assistant", "blank", "D"), (3, "assistant", None, "uK"), (3, "user", None, "Ka"),
    ]
    assert turns.repaired(turns.repair(turns_of(spark, []))).count() == 0


def test_digests_follow_the_order(spark):
    rows = [(c, i, f"{c}é{i}" if i % 7 else None) for c in (1, 2, None) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, text long, said string").repartition(7)
    got = {x.id: (x.sha256, x.n_chars) for x in digests_in_order(df, "id", ["text"], "said", "\n").collect()}
    joined = {c: "\n".join(t or "" for i, _, t in rows if i == c) for c in (1, 2, None)}
    assert got == {c: (hashlib.sha256(t.encode()).hexdigest(), len(t)) for c, t in joined.items()}


# -- chat formatting --------------------------------------------------------------------
def test_no_text_poses_as_a_marker():
    r = random.Random(3)
    bits = [*chat.MARKERS, "\\", "<", "[", "/", "s>", "INST]", "a", " ", ":", "]", "\n"]
    for _ in range(20_000):
        said = [(r.choice(["system", "user", "assistant", "", "tool", "[:]<s>"]), "".join(r.choices(bits, k=r.randint(0, 7)))) for _ in range(3)]
        text = "".join(chat.format_turn(role, [{"type": "text", "text": t}])["formatted"] for role, t in said)
        assert list(chat.read_turns(text)) == said
    with pytest.raises(ValueError):
        list(chat.read_turns("<s>fine</s> stray"))


def part(type_, **of):
    return {"type": type_} | dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages")) | of


def test_parts_become_placeholders_in_order(spark):
    content = [
        part("text", text="See [IM"), part("text", text="G]"), part("image", ref="a.png", width=57, height=28), part("text", text=" and "),
        part("audio", ref="b.wav", seconds=1.01), part("document", ref="c.pdf", pages=2), part("image", ref="d.png"), None,
    ]
    df = spark.createDataFrame([(1, "user", content, "x"), (2, "assistant", content[:3], "x"), (3, None, None, "x")],
                               f"id int, role string, content array<{chat.PART}>, formatted string")
    user, assistant, none = chat.format_turns(df).orderBy("id").collect()
    assert user.formatted == r"[INST]See [\IMG][IMG] and [AUDIO][DOC][IMG][/INST]"
    assert [(a.type, a.ref, a.tokens) for a in user.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 26), ("document", "c.pdf", 2048), ("image", "d.png", 1)]
    assert all(user.formatted.startswith(chat.PLACEHOLDERS[a.type], a.start) for a in user.attachments)
    assert user.attachment_tokens == 2078 and user.loss_start == user.loss_end == 0
    assert assistant.formatted[assistant.loss_start : assistant.loss_end] == r"See [\IMG][IMG]"
    assert none.formatted == "[ROLE][:][/ROLE]" and none.attachments == []
    assert chat.format_turns(df.limit(0)).count() == 0


def test_formatted_turns_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", None, "", "é\n" * 100_000, r"[\INST]"]
    df = spark.createDataFrame([(i, "assistant", t) for i, t in enumerate(texts)], "id int, role string, text string")
    made = chat.format_turns(df.withColumn("content", chat.text_part("text"))).withColumn("read", chat.parsed("formatted"))
    learned = chat.unescaped(F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)"))
    for row in made.withColumn("learned", learned).collect():
        assert [tuple(x) for x in row.read] == [("assistant", texts[row.id] or "")] and row.learned == (texts[row.id] or "")

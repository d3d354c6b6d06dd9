"""Conversation repair against trying all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from admitlens.llm.conversation_repair import cheapest_edits, conversation_checksums, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string"
SPACES = " \t\n\x0b\f\r"


def all_edits(turns):
    """The least (cost, letters, turns left) over all edits of ``turns``: (role, text, fault)."""
    best = {(len(turns), state): (0, "", []) for state in ("", "a")}
    for at in range(len(turns), -1, -1):
        for state in ["", "s", "u", "a"] * 4:  # repeated, because insertions stay at the same turn
            wanted, name = ("a", "assistant") if state == "u" else ("u", "user")
            options = [("I", 2, (at, wanted), [(name, "")])]
            if at < len(turns):
                role, text, fault = turns[at]
                options.append(("D", 3, (at + 1, state), []))
                if fault in (None, "truncated"):
                    extra = int(fault is not None)
                    options.append(("R", 2 + extra, (at + 1, wanted), [(name, text)]))
                    if role[:1] == wanted or (role[:1] == "s" and state == ""):
                        options.append(("K", extra, (at + 1, role[:1]), [(role, text)]))
            found = [(cost + best[to][0], letter + best[to][1], left + best[to][2]) for letter, cost, to, left in options if to in best]
            found += [best[at, state]] if (at, state) in best else []
            if found:
                best[at, state] = min(found)
    return best[0, ""]


def expected(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            text = text or ""
            conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", hashlib.sha256(text.encode()).digest(), text))
    result = {}
    for conv_id, turns in conversations.items():
        turns.sort()
        marked, seen = [], set()
        for _, _, role, _, text in turns:
            ending = text.strip(SPACES)[-1:]
            fault = "blank" if not ending else "duplicate" if (role, text) in seen else None if ending in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = [t[1] for t in turns if t[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, audit, left = all_edits(marked)
        faults = [m[2] for m in marked]
        result[conv_id] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, left)
    return result


def made_up_rows(conversations, longest, seed=4):
    rng = random.Random(seed)
    texts = ["Hello there.", "Why?", "and then", "", " \n", "Yes!", "no end \t", "End. ", None, "É."]
    rows = []
    for conv_id in range(conversations):
        for turn in range(rng.randint(1, longest)):
            number = rng.choice([turn, turn, turn, turn + 2, None])
            rows.append((conv_id, number, rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None]), rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}."))
    return rows + [(None, 1, "user", "No conversation.")]


def test_repairs_equal_trying_all_edits(spark):
    rows = made_up_rows(300, 9) + [(900, 1, "user", "Again and again.")] * 500
    rows += [(901, k, ["user", "assistant", "user"][k % 3], f"Long {k}.") for k in range(700)]
    want = expected(rows)
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("x")).repartition(6)
    report, left = repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {conv_id: w[:-1] for conv_id, w in want.items()}
    turns_left = {}
    for r in left.orderBy("conv_id", "step").collect():
        turns_left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns_left == {conv_id: w[-1] for conv_id, w in want.items() if w[-1]}
    sums = {r.conv_id: r.sha256 for r in conversation_checksums(left).collect()}
    assert sums == {c: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in t).encode()).hexdigest() for c, t in turns_left.items()}


def test_long_conversations_take_the_cheapest_edits():
    rng = random.Random(9)
    for length in (1, 2, 3, 40, 300):
        letters = bytes(rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 9, 13]) for _ in range(length))
        faults = [None, "truncated", "blank", "duplicate"]
        turns = [(["system", "user", "assistant", "tool"][x % 4], "", faults[x // 4]) for x in letters]
        assert cheapest_edits(letters) == all_edits(turns)[1]


def test_empty_table(spark):
    report, left = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == left.count() == conversation_checksums(left).count() == 0

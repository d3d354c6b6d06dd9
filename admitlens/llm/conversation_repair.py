"""Repair the turn structure of conversations at the least cost.

A whole conversation begins with at most one system turn and then alternates
between user and assistant, ending with the assistant.  Turns are kept (K),
given another role (R), deleted (D) or inserted without text (I).  What may
follow depends on one of four states only: nothing yet, or the last turn's role.

The cheapest edits are found by divide and conquer: cost vectors over the four
states run forward from the beginning and backward from the end and meet in the
middle; the best state there splits the conversation into two smaller ones.  So
beside its answer a conversation needs memory for one letter per turn.

Texts stay out of this.  A turn is reduced to a letter for its role and fault,
and conversations of any length are numbered, searched for repeats and put
together from pieces that different tasks made.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from admitlens.llm.tables import stored

START, SYSTEM, USER, ASSISTANT = range(4)
#: Faults of a turn.  The last two mark further copies of a turn, which have no row of their own.
FINE, TRUNCATED, BLANK, DUPLICATE, BLANK_COPY, DUPLICATE_COPY = range(6)
INITIALS = "sua"
_AFTER_INSERT = [USER, USER, ASSISTANT, USER]
_ENDINGS = [(0, ""), (4, "II"), (2, "I"), (0, "")]
#: Costs this far above the best state's can never be made up for: any state can follow another's edits for less.
_HOPELESS = 50
BATCH_ROWS = 10_000
_SPACES = " \t\n\x0b\f\r"


def _edits(letter: int, state: int) -> dict[int, tuple[int, str]]:
    """For one turn in a given state: the cheapest edits to every next state, as cost and letters.

    An insertion before a deleted turn is left to a later place, where it costs the same and sorts first.
    """
    fault, initial = divmod(letter, 4)
    found = {state: (3, "D")}
    if fault > TRUNCATED:
        return found
    for inserts in range(2):
        at = _AFTER_INSERT[state] if inserts else state
        nexts = [(USER if at != USER else ASSISTANT, 2, "R")]
        if initial < len(INITIALS) and (at == START if INITIALS[initial] == "s" else initial + 1 == _AFTER_INSERT[at]):
            nexts.append((initial + 1, 0, "K"))
        for after, cost, edit in nexts:
            option = (cost + 2 * inserts + (fault == TRUNCATED), "I" * inserts + edit)
            found[after] = min(found.get(after, option), option)
    return found


_EDITS = [[_edits(letter, state) for state in range(4)] for letter in range(24)]


@lru_cache(maxsize=100_000)
def _forward(vector: tuple, letter: int) -> tuple:
    """Move (cost, place of its edits in ASCII order) per state over one turn; costs are relative to the best."""
    best = {}
    for state, reached in enumerate(vector):
        if reached:
            for after, (cost, edits) in _EDITS[letter][state].items():
                option = (reached[0] + cost, reached[1], edits)
                best[after] = min(best.get(after, option), option)
    least = min(cost for cost, _, _ in best.values())
    order = sorted(option[1:] for option in best.values())
    return tuple(
        (best[s][0] - least, order.index(best[s][1:])) if s in best and best[s][0] - least < _HOPELESS else None for s in range(4)
    )


@lru_cache(maxsize=100_000)
def _backward(vector: tuple, letter: int) -> tuple:
    """Move the cost of what is left per state back over one turn; costs are relative to the best."""
    costs = [min((cost + vector[after] for after, (cost, _) in _EDITS[letter][state].items() if vector[after] is not None), default=None) for state in range(4)]
    least = min(c for c in costs if c is not None)
    return tuple(c - least if c is not None and c - least < _HOPELESS else None for c in costs)


def _crossing(reached: tuple, left: list | tuple) -> int:
    """The state with the least total cost, ties to the edits that sort first."""
    return min((r[0] + rest, r[1], s) for s, (r, rest) in enumerate(zip(reached, left, strict=True)) if r and rest is not None)[2]


def _only(state: int, value) -> tuple:
    return tuple(value if s == state else None for s in range(4))


def _between(letters: bytes, low: int, high: int, first: int, last: int) -> str:
    if high - low == 1:
        return _EDITS[letters[low]][first][last][1]
    middle = (low + high) // 2
    reached, left = _only(first, (0, 0)), _only(last, 0)
    for k in range(low, middle):
        reached = _forward(reached, letters[k])
    for k in range(high - 1, middle - 1, -1):
        left = _backward(left, letters[k])
    state = _crossing(reached, left)
    return _between(letters, low, middle, first, state) + _between(letters, middle, high, state, last)


def cheapest_edits(letters: bytes) -> str:
    """The cheapest edits of a conversation, given as 4 * fault + place of the role's initial in ``INITIALS`` (3: another one).

    Of equally cheap ones, those that come first in ASCII order.
    """
    reached = _only(START, (0, 0))
    for letter in letters:
        reached = _forward(reached, letter)
    last = _crossing(reached, [cost for cost, _ in _ENDINGS])
    return (_between(letters, 0, len(letters), START, last) if letters else "") + _ENDINGS[last][1]


def edited_turns(letters: bytes, edits: str):
    """What edits leave: per turn its place among the rows and its new role; a missing one means an inserted turn or the old role."""
    roles, last, letter, row = (None, None, "user", "assistant"), START, 0, 0
    for edit in edits:
        if edit == "I":
            last = _AFTER_INSERT[last]
            yield None, roles[last]
            continue
        fault, initial = divmod(letters[letter], 4)
        if edit != "D":
            last = initial + 1 if edit == "K" else _AFTER_INSERT[last]
            yield row, roles[last] if edit == "R" else None
        letter += 1
        row += fault < BLANK_COPY


def _counts(letters: bytes, edits: str) -> list[int]:
    """Blank, duplicate and truncated turns, neighbours with roles out of order, and the cost of the edits."""
    faults, initials = [x // 4 for x in letters], bytes(x % 4 for x in letters)
    legal = sum(initials[k : k + 2] in (b"\0\1", b"\1\2", b"\2\1") for k in range(len(initials) - 1))
    kept = [edit for edit in edits if edit != "I"]
    cost = 3 * edits.count("D") + 2 * (edits.count("R") + edits.count("I")) + sum(f == TRUNCATED and e != "D" for f, e in zip(faults, kept, strict=True))
    return [sum(f in (BLANK, BLANK_COPY) for f in faults), sum(f in (DUPLICATE, DUPLICATE_COPY) for f in faults), faults.count(TRUNCATED), len(letters) - 1 - legal, cost]


@lru_cache(maxsize=50_000)
def _repair(letters: bytes) -> tuple[str, list[int]]:
    edits = cheapest_edits(letters)
    return edits, _counts(letters, edits)


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with a key that only equal turns of a conversation share."""
    text = F.coalesce("text", F.lit("")).alias("text")
    known = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text)
    return known.select(F.struct("conv_id", "turn", "role", F.unhex(F.sha2("text", 256)).alias("checksum")).alias("key"), "text")


def _letter(fault: Column, initial: Column) -> Column:
    """One character from ``A`` on for a fault and a role."""
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.char(F.lit(65) + 4 * fault + place)


def _numbered(turns: DataFrame) -> DataFrame:
    """Different turns in the order of their conversations, with consecutive numbers ``at`` within every task's range."""
    content = F.rtrim(F.col("text"), F.lit(_SPACES))
    ended = F.substring(content, -1, 1).isin(".", "!", "?")
    fault = F.when(content == "", BLANK).when(ended, FINE).otherwise(TRUNCATED)
    different = _turns(turns).select("key", fault.alias("fault")).groupBy("key").agg(F.min("fault").alias("fault"), F.count("*").alias("copies"))
    return stored(different.repartitionByRange("key").sortWithinPartitions("key").withColumn("at", F.monotonically_increasing_id()), "turns")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and the cheapest edits that mend them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken in the
    order of ``turn``, missing numbers first, equal numbers by role and text checksum.
    A turn's first fault counts: blank; duplicate, with role and text of an earlier
    turn; truncated, not ending in ``.``, ``!`` or ``?``.  Keeping a turn costs 0, or 1
    if it is truncated; another role costs 2 more, an inserted turn 2, a deletion 3.
    Blank and duplicate turns are deleted.  Roles are told by their first letter.

    Returns two tables.  Per conversation: ``conv_id``, ``gaps`` in its turn numbers,
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours out of order),
    ``cost`` and ``audit``, the edits' letters, of equally cheap ones those that sort
    first.  And the mended turns: ``conv_id``, ``step`` from 0, ``role``, ``text``.

    Rows without a ``conv_id`` take no part; a null role or text counts as empty.
    """
    numbered = _numbered(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = numbered.select("at", "copies", "fault", F.col("key.conv_id").alias("conv_id"), F.col("key.role").alias("role"), F.col("key.checksum").alias("checksum"))
    same = ["conv_id", "role", "checksum"]
    again = rows.groupBy(*same).agg(F.min("at").alias("first_at"), F.count("*").alias("n")).where("n > 1").drop("n")
    initial, fault = F.substring("role", 1, 1), F.when(F.col("fault") == BLANK, BLANK).when(F.col("at") > F.col("first_at"), DUPLICATE).otherwise(F.col("fault"))
    copy = F.when(F.col("fault") == BLANK, BLANK_COPY).otherwise(DUPLICATE_COPY)
    letters = F.concat(_letter(fault, initial), F.repeat(_letter(copy, initial), (F.col("copies") - 1).cast("int")))
    pieces = (
        rows.join(again, same, "left").select("conv_id", "at", letters.alias("letters"))
        .groupBy("conv_id", F.shiftright("at", 33)).agg(F.min("at").alias("at"), F.array_sort(F.collect_list(F.struct("at", "letters")))["letters"].alias("letters"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", F.array_join("letters", "").alias("letters")))).alias("pieces"))
    )

    def repair(batches):
        names = ["blank", "duplicate", "truncated", "illegal", "cost"]
        for batch in batches:
            found = []
            for parts in batch.column(1).to_pylist():
                letters = bytes(x - 65 for part in parts for x in part["letters"].encode())
                found.append(_repair(letters) if len(letters) <= 32 else _repair.__wrapped__(letters))
            counts = [pa.array([f[1][k] for f in found], pa.int64()) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *counts, pa.array([f[0] for f in found], pa.string())], names=["conv_id", "pieces", *names, "audit"])

    repaired = stored(
        pieces.mapInArrow(repair, f"conv_id {kind}, pieces array<struct<at:long,letters:string>>, blank long, duplicate long, truncated long, illegal long, cost long, audit string"),
        "repairs",
    )
    turn = F.col("key.turn")
    gaps = numbered.groupBy(F.col("key.conv_id").alias("conv_id")).agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"))
    report = repaired.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, _mended(turns, numbered, repaired, kind)


def _mended(turns: DataFrame, numbered: DataFrame, repaired: DataFrame, kind: str) -> DataFrame:
    """The turns that the edits leave or insert."""
    schema = pa.schema([("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)), ("step", pa.int64()), ("at", pa.int64()), ("role", pa.string())])

    def steps(batches):
        rows = []
        for conv_id, pieces, edits in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            letters = bytes(x - 65 for piece in pieces for x in piece["letters"].encode())
            firsts = list(accumulate((sum(x < 65 + 4 * BLANK_COPY for x in piece["letters"].encode()) for piece in pieces), initial=0))
            for step, (row, role) in enumerate(edited_turns(letters, edits)):
                piece = bisect_right(firsts, row) - 1 if row is not None else None
                rows.append((conv_id, step, None if row is None else pieces[piece]["at"] + row - firsts[piece], role))
                if len(rows) == BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    left = stored(repaired.select("conv_id", "pieces", "audit").mapInArrow(steps, f"conv_id {kind}, step long, at long, role string"), "steps")
    texts = _turns(turns).groupBy("key").agg(F.any_value("text").alias("text"))
    kept = left.where("at IS NOT NULL").withColumnRenamed("role", "new_role").join(numbered.select("at", "key"), "at").join(texts, "key")
    inserted = left.where("at IS NULL").select("conv_id", "step", "role", F.lit("").alias("text"))
    return kept.select("conv_id", "step", F.coalesce("new_role", "key.role").alias("role"), "text").union(inserted)


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's lines ``role:text`` in the order of ``step``, as ``conv_id`` and ``sha256``.

    Lines are read one after the other in their order, so no conversation is held in memory.
    """
    kind, arrow = turns.schema["conv_id"].dataType.simpleString(), to_arrow_type(turns.schema["conv_id"].dataType)

    def read(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or conv_id != current:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], arrow), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], arrow), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line")).repartition("conv_id")
    return lines.sortWithinPartitions("conv_id", "step").select("conv_id", "line").mapInArrow(read, f"conv_id {kind}, sha256 string")


__all__ = ["repair_conversations", "conversation_checksums", "cheapest_edits", "edited_turns"]

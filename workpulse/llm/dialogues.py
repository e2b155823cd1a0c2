"""Repair of conversations whose turns are missing, empty, doubled, cut off or under the wrong role.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation. The cheapest edits that lead there are found by
dynamic programming over four states. Costs to the end are computed backwards,
but kept only at checkpoints about as far apart as there are checkpoints; the
blocks between them are computed again while the edits are written walking
forward. So memory grows with the square root of a conversation, and Spark's
sort brings the turns in both directions.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

#: Costs of giving a turn another role, deleting it, inserting one, and keeping one that is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Roles by code; any other role has the code 3.
ROLES = ("system", "user", "assistant")
#: States are: nothing yet, after the system turn, after a user turn, after an assistant turn.
#: Per state the role code that may follow besides a first system turn, and the state after it.
NEXT_ROLE, NEXT_STATE = (1, 1, 2, 1), (2, 2, 3, 2)
#: Cost to end in each state when no turns are left.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Turns between checkpoints at first; doubled as they become many.
FIRST_STEP = 64

#: Neighbouring role initials of a sound conversation.
SOUND = {"su", "ua", "au"}
#: What a row of the sorted stream is: a turn on the way back, the mark that the next turn is new, a turn.
BACK, MARK, TURN = 0, 1, 2


def _options(later: tuple[int, ...], role: int, cut_off: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn: letter, state after, and cost to the end."""
    yield "D", state, DELETE + later[state]
    if role == NEXT_ROLE[state]:
        yield "K", NEXT_STATE[state], cut_off + later[NEXT_STATE[state]]
    elif role == 0 and state == 0:
        yield "K", 1, cut_off + later[1]
    yield "R", NEXT_STATE[state], REROLE + cut_off + later[NEXT_STATE[state]]


@cache
def _costs(later: tuple[int, ...], role: int, cut_off: int) -> tuple[int, ...]:
    best = [min(cost for _, _, cost in _options(later, role, cut_off, state)) for state in range(4)]
    for _ in range(3):
        best = [min(best[state], INSERT + best[NEXT_STATE[state]]) for state in range(4)]
    return tuple(best)


@cache
def costs_before(later: tuple[int, ...], role: int, cut_off: int) -> tuple[int, ...]:
    """Costs per state before a turn, given those after it, less their smallest.

    Only differences matter for the edits, so few different tuples ever occur.
    """
    best = _costs(later, role, cut_off)
    return tuple(cost - min(best) for cost in best)


@cache
def cheapest_edits(later: tuple[int, ...], role: int, cut_off: int, state: int) -> tuple[str, int]:
    """Letters of the edits up to and with this turn, and the state after; of equal costs the least letters."""
    best, letters = _costs(later, role, cut_off), ""
    while True:
        tight = [(letter, after) for letter, after, cost in _options(later, role, cut_off, state) if cost == best[state]]
        if INSERT + best[NEXT_STATE[state]] == best[state]:
            tight.append(("I", NEXT_STATE[state]))
        letter, state = min(tight)
        letters += letter
        if letter != "I":
            return letters, state


class Repair:
    """The repair of one conversation: its new turns from last to first, then all turns in order.

    Edits come as ``letter, role, text, number of turns``. Deletions in a row are one edit.
    """

    def __init__(self) -> None:
        self.checkpoints, self.step = [AT_END], FIRST_STEP
        self.left, self.costs = 0, AT_END
        self.state, self.kept_cut_off = 0, 0
        self.block: list[list] = []

    def back(self, role: int, cut_off: int) -> None:
        self.costs = costs_before(self.costs, role, cut_off)
        self.left += 1
        if self.left % self.step == 0:
            self.checkpoints.append(self.costs)
            if len(self.checkpoints) > 2 * self.step:
                self.checkpoints, self.step = self.checkpoints[::2], 2 * self.step

    def delete(self) -> Iterator[tuple]:
        """Take a turn that has to go."""
        if self.block:
            self.block[-1][4] += 1
        else:
            yield "D", None, None, 1

    def forward(self, code: int, cut_off: int, role: str, text: str) -> Iterator[tuple]:
        """Take the next new turn; edits come out when its block is complete."""
        self.block.append([code, cut_off, role, text, 0])
        self.left -= 1
        if self.left % self.step:
            return
        later = [self.checkpoints[self.left // self.step]]
        for code, cut_off, *_ in reversed(self.block[1:]):
            later.append(costs_before(later[-1], code, cut_off))
        for (code, cut_off, role, text, deleted), costs in zip(self.block, reversed(later)):
            letters, after = cheapest_edits(costs, code, cut_off, self.state)
            for letter in letters[:-1]:
                yield self._inserted()
            if letters[-1] == "D":
                deleted += 1
            else:
                self.kept_cut_off += cut_off
                yield letters[-1], role if letters[-1] == "K" else ROLES[NEXT_ROLE[self.state]], text, 1
            if deleted:
                yield "D", None, None, deleted
            self.state = after
        self.block = []

    def _inserted(self) -> tuple:
        role, self.state = ROLES[NEXT_ROLE[self.state]], NEXT_STATE[self.state]
        return "I", role, "", 1

    def end(self) -> Iterator[tuple]:
        """Turns to add after the last one."""
        while AT_END[self.state]:
            yield self._inserted()


def repaired(rows: Iterator[tuple], faults: Counter) -> Iterator[tuple]:
    """Edits of one conversation from its sorted stream; counts its faults on the way."""
    repair, new, before, first, last = Repair(), None, None, None, None
    for kind, code, cut_off, turn, role, text in rows:
        if kind == BACK:
            repair.back(code, cut_off)
            continue
        if kind == MARK:
            new = code, cut_off
            continue
        faults["illegal"] += before is not None and before + role[:1] not in SOUND
        before = role[:1]
        if turn is not None:
            faults["turns"] += turn != last
            first, last = turn if first is None else first, turn
        if new:
            faults["truncated"] += new[1]
            yield from repair.forward(*new, role, text)
            new = None
        else:
            faults["blank" if code is None else "duplicate"] += 1
            yield from repair.delete()
    yield from repair.end()
    faults["kept_cut_off"] = repair.kept_cut_off
    faults["gaps"] = 0 if first is None else last - first + 1 - faults["turns"]


def _in_both_directions(turns: DataFrame) -> DataFrame:
    """The sorted stream of every conversation: new turns from last to first, then each turn, new ones after a mark."""
    initial = F.substring("role", 1, 1)
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).select(
        "*", F.col("turn").isNotNull().cast("int").alias("timed"),
        F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"),
        F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"),
               F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)).alias("code"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).cast("int").alias("cut_off"),
    )
    # Equal turns are reduced to their first before the shuffle, however many there are.
    new = rows.where("code IS NOT NULL").groupBy("conv_id", "a", "b").agg(
        F.min(F.struct("timed", "turn")).alias("first"), F.min("code").alias("code"), F.min("cut_off").alias("cut_off")
    )
    marks = new.select("*", F.explode(F.array(F.lit(BACK), F.lit(MARK))).alias("kind")).selectExpr(
        "conv_id", "kind", "code", "cut_off", "null as turn_", "null as role", "null as text",
        f"if(kind = {BACK}, 0, 1) as way", f"if(kind = {BACK}, 1 - first.timed, first.timed) as timed",
        *(f"if(kind = {BACK}, ~{c}, {c}) as {c.split('.')[-1]}" for c in ("first.turn", "a", "b")),
    )
    stream = marks.unionByName(rows.selectExpr(
        "conv_id", f"{TURN} as kind", "code", "cut_off", "turn as turn_", "role", "text", "1 as way", "timed", "turn", "a", "b"
    ))
    order = ["conv_id", "way", "timed", "turn", "a", "b", "kind"]
    return stream.repartition("conv_id").sortWithinPartitions(*order).select(
        "conv_id", "kind", "code", "cut_off", "turn_", "role", "text"
    )


def _each_conversation(
    turns: DataFrame, handle: Callable[[Iterator[tuple], Counter], Iterator[tuple]], columns: list[tuple[str, pa.DataType]]
) -> DataFrame:
    """Rows that ``handle`` makes of each conversation's edits and faults, after its id."""
    schema = pa.schema([("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)), *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out, size = [], 0
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        for conv_id, group in groupby(rows, key=itemgetter(0)):
            faults: Counter = Counter()
            for found in handle(repaired((row[1:] for row in group), faults), faults):
                out.append((conv_id, *found))
                size += 100 + sum(len(value) for value in found if isinstance(value, str))
                if size > 1 << 22:
                    yield batch()
                    out, size = [], 0
        if out:
            yield batch()

    return _in_both_directions(turns).mapInArrow(run, from_arrow_schema(schema))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest sound form of every conversation, with the edit behind each turn.

    Takes ``conv_id, turn, role, text`` and returns ``conv_id, position, edit,
    role, text, turns``: edit is K (kept), R (other role), I (inserted, to be
    written) or D (``turns`` turns deleted here; role and text are NULL).
    Turns without text and repeats of an earlier role and text always go.

    Turns stand in order of ``turn``, NULL first, equal ones by a hash of role
    and text. NULL roles and texts count as empty, NULL ids as one conversation.
    No turns give no rows. One task writes a conversation, however long, but
    never holds it.
    """

    def numbered_edits(edits: Iterator[tuple], faults: Counter) -> Iterator[tuple]:
        return ((n, *edit) for n, edit in enumerate(edits))

    columns = [("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()), ("turns", pa.int64())]
    return _each_conversation(turns, numbered_edits, columns)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def report_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired form of each conversation.

    ``conversations(conv_id)`` are the ids to report, also without any turns.
    Returns ``conv_id``, the numbers of missing turns, blank, duplicate and
    cut-off turns and of neighbours whose roles do not follow each other, the
    cost and letters of the edits, and the SHA-256 of the repaired ``role:text``
    lines. See ``repair_conversations`` for the rules.
    """
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def report(edits: Iterator[tuple], faults: Counter) -> Iterator[tuple]:
        audit, digest, cost, gap = [], hashlib.sha256(), 0, ""
        for letter, role, text, count in edits:
            audit.append(letter * count)
            cost += price[letter] * count
            if letter != "D":
                digest.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
        faults["cost"] = cost + CUT_OFF * faults["kept_cut_off"]
        yield *(faults[name] for name in COUNTS), "".join(audit), digest.hexdigest()

    columns = [*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    found = _each_conversation(turns, report, columns).withColumnRenamed("conv_id", "found_id")
    every = conversations.select("conv_id").distinct()
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )

"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept (K, costs 0), given another role (R, 2), deleted (D, 3; blank
and repeated turns have to be) or inserted without text (I, 2); a cut-off turn that stays costs 1
more. Of the cheapest repairs the one whose letters come first in ASCII order is taken.

Cost and letters of a repair are one integer. Its high digits are the cost. Below them every turn
has three octal digits: the turns inserted before it and its own letter, filled up with zeros. An
end thus sorts before any letter, and plain integer minima over the states of the conversation
find the answer.

Conversations of any length are solved in runs of at most 1,024 turns. A run gives its best repair
for each state before and after it, so the runs of one conversation are found by different tasks;
the same minimum over runs, with ranks in place of letters, then joins them.

Turns are ordered by number (nulls first), role and text. Defined cases: a null role or text is one
space; turns without a conversation id form one conversation; a table without rows gives none.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import save

BLANKS = " \t\n\x0b\f\r"
RUN_BITS = 10  # runs of up to 2 ** 10 turns
START, SYSTEM, USER, ASSISTANT = range(4)  # what the turns so far end with
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LETTERS = " DIKR"  # their places are the octal digits
SLOT = 9  # bits of a turn's three digits
END_INSERTS = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

ORDERS = ("su", "ua", "au")  # roles that may follow each other
BATCH_CHARS = 16_000_000
COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _moved(state: int) -> tuple[int, str]:
    """The state after a user or assistant turn, whichever may follow, and that turn's role."""
    return (ASSISTANT, "assistant") if state == USER else (USER, "user")


@lru_cache(maxsize=None)
def _steps(initial: str, fault: str) -> list[list[tuple[int, int, int]]]:
    """For each state before a turn: (state after it, cost, digits), the best of each state after."""
    steps = []
    for before in range(4):
        best: dict[int, tuple[int, int]] = {}
        state, cost, letters = before, 0, ""
        for _ in range(3):
            ways = [(state, 3, "D")]
            if fault not in ("blank", "duplicate"):
                left = int(fault == "truncated")
                ways.append((_moved(state)[0], 2 + left, "R"))
                if state in NEXT.get(initial, {}):
                    ways.append((NEXT[initial][state], left, "K"))
            for after, price, letter in ways:
                digits = int("".join(str(LETTERS.index(c)) for c in (letters + letter)).ljust(3, "0"), 8)
                best[after] = min(best.get(after, (99, 0)), (cost + price, digits))
            state, cost, letters = _moved(state)[0], cost + 2, letters + "I"
        steps.append([(after, *way) for after, way in best.items()])
    return steps


def best_ways(turns: tuple[tuple[str, str], ...]) -> dict[tuple[int, int], tuple[int, str]]:
    """(cost, letters) of the best repair of (initial, fault) turns for each state before and after."""
    top = SLOT * len(turns)
    found = {}
    for before in range(4):
        here = {before: 0}
        for i, turn in enumerate(turns, 1):
            there: dict[int, int] = {}
            for state, weight in here.items():
                for after, cost, digits in _steps(*turn)[state]:
                    total = weight + (cost << top) + (digits << top - SLOT * i)
                    if after not in there or total < there[after]:
                        there[after] = total
            here = there
        for after, weight in here.items():
            digits = f"{weight & (1 << top) - 1:o}".zfill(3 * len(turns)).replace("0", "")
            found[before, after] = (weight >> top, digits.translate({48 + i: c for i, c in enumerate(LETTERS)}))
    return found


@lru_cache(maxsize=20_000)
def _short_ways(turns: tuple[tuple[str, str], ...]) -> dict[tuple[int, int], tuple[int, str]]:
    """Short conversations have few patterns, so a task remembers their repairs."""
    return best_ways(turns)


def join_runs(runs: list[tuple[list[int], list[int]]]) -> tuple[int, list[int], int]:
    """Cost, rank of each run's letters, and inserts at the end, of a whole conversation's repair.

    A run has for each state before and after it (``4 * before + after``) the cost, or -1, and the
    rank of the letters among all of the run.
    """
    top = 5 * len(runs) + 2
    here = {START: 0}
    for i, (costs, ranks) in enumerate(runs, 1):
        there: dict[int, int] = {}
        for state, weight in here.items():
            for after in range(4):
                way = 4 * state + after
                if costs[way] >= 0:
                    total = weight + (costs[way] << top) + (ranks[way] << top - 5 * i)
                    if after not in there or total < there[after]:
                        there[after] = total
        here = there
    weight = min(w + (2 * END_INSERTS[s] << top) + END_INSERTS[s] for s, w in here.items())
    digits = f"{weight >> 2 & (1 << top - 2) - 1:b}".zfill(top - 2)
    return weight >> top, [int(digits[i : i + 5], 2) for i in range(0, top - 2, 5)], weight & 3


def _keys(turns: DataFrame) -> list[Column]:
    """What turns are ordered by, and taken as equal by: conversation, number, role and text."""
    return [F.col("conv_id"), F.col("turn"), F.col("role"), F.unhex(F.md5("text")).alias("text_key")]


def _faults(turns: DataFrame) -> DataFrame:
    """Every turn in order of ``at``, with its role's initial and first fault, without its text."""
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    order = ["conv_id", "turn", "role", "text_key"]
    # Equal turns can't be told apart, so their source order spreads them over several tasks.
    placed = turns.select(*_keys(turns), fault.alias("fault"), F.monotonically_increasing_id().alias("source"))
    placed = placed.repartitionByRange(*order, "source").sortWithinPartitions(*order)
    placed = save(placed.drop("source").withColumn("at", F.monotonically_increasing_id()), "turns")
    first = placed.groupBy("conv_id", "role", "text_key").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    repeated = F.col("new").isNull() & (F.col("fault") != "blank")
    return placed.join(first, "at", "left").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))


_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    """Rows as a batch of the schema that ``ddl`` gives to Spark."""
    schema = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, ddl.split(", "))])
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


# Where a run starts and the key of its first turn; its ends; its counts; its best repairs.
RUNS = (
    "run long, conv_id long, turn long, role string, text_key binary, "
    "first string, last string, lowest long, highest long, turns long, "
    "blank long, duplicate long, truncated long, illegal long, "
    "costs array<long>, ranks array<long>, letters array<string>"
)
PLANS = "run long, rank long, inserts long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long"


def _solved_runs(turns: DataFrame) -> DataFrame:
    """One row for each run of turns: its counts, and its best repairs between all states."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for _, run in groupby(rows, lambda r: (r[0] >> RUN_BITS, r[1])):
            at, conv_ids, numbers, roles, keys, faults = zip(*run)
            initials = [r[:1] for r in roles]
            ways = (_short_ways if len(at) <= 16 else best_ways)(tuple(zip(initials, faults)))
            letters = sorted({w[1] for w in ways.values()})
            costs, ranks = [-1] * 16, [0] * 16
            for (before, after), (cost, edits) in ways.items():
                costs[4 * before + after], ranks[4 * before + after] = cost, letters.index(edits)
            known = [n for n in numbers if n is not None]
            ends = (initials[0], initials[-1], min(known, default=None), max(known, default=None), len(set(known)))
            counts = [faults.count(f) for f in COUNTS[:3]]
            illegal = sum(a + b not in ORDERS for a, b in zip(initials, initials[1:]))
            out.append((at[0], conv_ids[0], numbers[0], roles[0], keys[0], *ends, *counts, illegal, costs, ranks, letters))
            if len(out) == 1000:
                yield _batch(out, RUNS)
                out = []
        yield _batch(out, RUNS)

    columns = turns.select("at", "conv_id", "turn", "role", "text_key", "fault")
    return columns.repartition(F.shiftright("at", RUN_BITS)).sortWithinPartitions("at").mapInArrow(solve, RUNS)


def _joined_runs(runs: DataFrame) -> DataFrame:
    """What each run adds to its conversation's repair, with the conversation's counts."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.column(0).to_pylist():
                cost, ranks, inserts = join_runs([(r["costs"], r["ranks"]) for r in row])
                counts = [sum(r[c] for r in row) for c in COUNTS]
                counts[3] += sum(a["last"] + b["first"] not in ORDERS for a, b in zip(row, row[1:]))
                known = [r for r in row if r["turns"]]
                turns = sum(r["turns"] for r in known) - sum(a["highest"] == b["lowest"] for a, b in zip(known, known[1:]))
                gaps = known[-1]["highest"] - known[0]["lowest"] + 1 - turns if known else 0
                ends = [0] * (len(row) - 1) + [inserts]
                out += [(r["run"], k, e, gaps, *counts, cost) for r, k, e in zip(row, ranks, ends)]
            yield _batch(out, PLANS)

    parts = ("run", "first", "last", "lowest", "highest", "turns", *COUNTS, "costs", "ranks")
    whole = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*parts))).alias("runs"))
    return whole.select("runs").mapInArrow(join, PLANS)


def _with_edits(turns: DataFrame) -> DataFrame:
    """Turns in order, by conversation, each run's edits in a row before its first turn."""
    runs = save(_solved_runs(_faults(turns)), "runs")
    edits = F.concat(F.get("letters", F.col("rank").cast("int")), F.repeat(F.lit("I"), F.col("inserts").cast("int")))
    plans = _joined_runs(runs).join(runs.drop(*COUNTS), "run")
    plans = plans.select("conv_id", "turn", "role", "text_key", "run", edits.alias("edits"), "gaps", *COUNTS, "cost")
    both = turns.select(*_keys(turns), "text").unionByName(plans, allowMissingColumns=True)
    order = ["conv_id", "turn", "role", "text_key", F.col("run").asc_nulls_last()]
    both = both.repartition("conv_id").sortWithinPartitions(*order)
    return both.select("conv_id", "role", "text", "edits", "gaps", *COUNTS, "cost")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """(first row, rows) of each conversation; only one batch is held."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, own in groupby(rows, lambda r: r[0]):
        first = next(own)
        yield first, chain([first], own)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn of one conversation, inserted and deleted ones too."""
    state, edits = START, deque()
    for _, role, text, more, *_ in rows:
        if more is not None:
            edits.extend(more)
            continue
        while (edit := edits.popleft()) == "I":
            state, new = _moved(state)
            yield "I", new, ""
        if edit == "K":
            state = NEXT[role[:1]][state]
        elif edit == "R":
            state, role = _moved(state)
        yield edit, role, text
    for edit in edits:
        state, new = _moved(state)
        yield edit, new, ""


def _plain(turns: DataFrame) -> DataFrame:
    """The columns used, with one space for a null role or text."""
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(*[F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")], *filled)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text) of the turns that repaired conversations have."""
    schema = "conv_id long, place long, edit string, role string, text string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for first, rows in _conversations(batches):
            stay = (t for t in _edited(rows) if t[0] != "D")
            for place, turn in enumerate(stay):
                out.append((first[0], place, *turn))
                held += len(turn[2])
                if len(out) == 10_000 or held > BATCH_CHARS:
                    yield _batch(out, schema)
                    out, held = [], 0
        yield _batch(out, schema)

    return _with_edits(_plain(turns)).mapInArrow(repair, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns(conv_id, turn, role, text)`` and its cheapest repair.

    Columns: conv_id; gaps, the missing numbers between the lowest and the highest turn; the turns
    whose first fault is blank, duplicate (role and text came before) or truncated (no ``.``, ``!``
    or ``?`` at the end); illegal, neighbours whose roles may not follow each other; cost and
    audit, the repair; repaired_sha256 of the repaired turns as lines of ``role:text``.

    A conversation's digest needs its turns one after the other, so they pass through one task,
    which holds a batch of them at a time.
    """
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for first, rows in _conversations(batches):
            digest, audit, mark = hashlib.sha256(), [], b""
            for edit, role, text in _edited(rows):
                audit.append(edit)
                if edit != "D":
                    digest.update(mark + f"{role}:{text}".encode())
                    mark = b"\n"
            out.append((first[0], *first[4:], "".join(audit), digest.hexdigest()))
            if len(out) == 1000:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    return _with_edits(_plain(turns)).mapInArrow(report, schema)

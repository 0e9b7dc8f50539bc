"""Repairs of conversations against a plain search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tessera.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, run string, edits string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        if not marks:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_repair(rows):
    """(cost, edits, turns) of the cheapest repair, by trying edits in order of cost and letters."""
    faults, done = faults_of(rows), set()
    heap = [(0, "", 0, "", None)]
    while heap:
        cost, edits, i, last, turns = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            kept = []
            while turns:
                turns, turn = turns
                kept.append(turn)
            return cost, edits, kept[::-1]
        new = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", i, new, (turns, f"{ROLES[new]}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last, turns))
            if faults[i] in ("", "truncated"):
                more = cost + (faults[i] == "truncated")
                heapq.heappush(heap, (more + 2, edits + "R", i + 1, new, (turns, f"{ROLES[new]}:{text}")))
                if role and role[0] in FOLLOWS[last]:
                    heapq.heappush(heap, (more, edits + "K", i + 1, role[0], (turns, f"{role}:{text}")))


def plain_report(rows):
    faults, initials = faults_of(rows), [r[1][:1] for r in rows]
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits, kept = plain_repair(rows)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def conversations():
    rng = random.Random(7)
    roles = ("user", "assistant", "system", "tool", "", "user", "assistant")
    texts = ("Yes.", "No!", "", " \n", "Why", "So? ", "é", " ", "Ok.\v")

    def turns(n, fewest):
        numbers = sorted(rng.sample(range(2 * n + fewest), n))
        return [(t, rng.choice(roles), rng.choice(texts) + rng.choice(("", f" {t}."))) for t in numbers]

    found = {i: turns(rng.randint(1, 9), 1) for i in range(150)}
    found[200] = turns(2600, 0)  # spans several runs
    found[201] = [(None, "user", "Hi."), (None, "user", "Hi."), (3, "assistant", "Hi."), (3, "assistant", "Hi.")]
    found[None] = [(None, "assistant", "Hi.")]
    return found


def test_reports_equal_a_plain_search(spark):
    made = conversations()
    rows = [(c, *r, "x", "y") for c, turns in made.items() for r in turns]
    random.Random(1).shuffle(rows)
    got = conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {c: plain_report(turns) for c, turns in made.items()}
    assert len(got) == len(made)


def test_repaired_turns_are_what_the_digest_covers(spark):
    made = {c: turns for c, turns in conversations().items() if c is not None and c < 40}
    rows = [(c, *r, "x", "y") for c, turns in made.items() for r in turns]
    got = conversation_repair.repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    for c, turns in made.items():
        own = sorted((r for r in got if r.conv_id == c), key=lambda r: r.place)
        _, edits, kept = plain_repair(turns)
        assert [f"{r.role}:{r.text}" for r in own] == kept
        assert [r.edit for r in own] == [e for e in edits if e != "D"]


def test_null_roles_and_texts_are_blanks_and_no_turns_give_no_rows(spark):
    rows = [(1, 0, None, "Hi.", "", ""), (1, 1, "assistant", None, "", "")]
    (got,) = conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (got.blank, got.illegal, got.cost, got.audit) == (1, 1, 6, "DD")
    assert conversation_repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

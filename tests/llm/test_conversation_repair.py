"""Conversation repair against a plain row-by-row version, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from larder.llm.conversation_repair import repair_conversations, repair_report

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(rows: list[tuple]) -> tuple:
    """All figures of one conversation; keeps the best (cost, letters, turns) of each state."""
    rows = sorted(((t, *(" " if x is None else x for x in said)) for t, *said in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen = "", set()
    for _, role, text in rows:
        end = text.strip()[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
    initials = [r[1][:1] for r in rows]
    numbers = [r[0] for r in rows if r[0] is not None]
    never = (10**9, "", ())
    best = {"": (0, "", ()), "s": never, "u": never, "a": (0, "", ())}
    for i in range(len(rows), -1, -1):
        if i < len(rows):
            _, role, text = rows[i]
            now = {}
            for state in best:
                cost, letters, turns = best[state]
                options = [(cost + 4, "D" + letters, turns)]
                for new, letter in [(role, "K"), ("user", "R"), ("assistant", "R")]:
                    if faults[i] in "-t" and (state, new[:1]) in FOLLOWS:
                        cost, letters, turns = best[FOLLOWS[state, new[0]]]
                        price = 3 * (letter == "R") + 3 * (faults[i] == "t")
                        options.append((cost + price, letter + letters, ((new, text), *turns)))
                now[state] = min(options)
            best = now
        for _ in range(3):
            for state in best:
                new = "assistant" if state == "u" else "user"
                cost, letters, turns = best[FOLLOWS[state, new[0]]]
                best[state] = min(best[state], (cost + 3, "I" + letters, ((new, ""), *turns)))
    cost, letters, turns = best[""]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        faults.count("b"), faults.count("d"), faults.count("t"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, letters, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest(),
    )


@pytest.mark.parametrize("batch_rows", ["10000", "5"])
def test_repair_equals_plain_version(spark, batch_rows):
    pick = random.Random(3)
    talks = {None: [(0, "user", "no id.")], 1: [(None, None, None)] * 3, 2: [(i, "user", "x" * 70_000 + "?") for i in range(2)]}
    for i in range(3, 160):
        talks[i] = [
            (pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "system", "tool", "", None]), pick.choice(["a.", "b?", "c", "d", " ", "", None, "e! \n"]))
            for _ in range(pick.choice([1, 2, 3, 5, 8, 13]))
        ]
    rows = [(c, *r, "extra") for c, talk in talks.items() for r in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, run string")
    ids = turns.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        got = {r[0]: tuple(r)[1:] for r in repair_report(repair_conversations(spark, turns), ids).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == {999: plain_repair([]), **{c: plain_repair(talk) for c, talk in talks.items()}}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert repair_report(repair_conversations(spark, turns), turns).count() == 0

"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty, or alternates between user and assistant, ends with the
assistant and may open with a system turn.  Every edit has a price, and a conversation gets
the cheapest edits that lead there; of equally cheap ones, those whose letters come first in
the alphabet (Delete, Insert, Keep, Rerole).

A conversation is cut into runs of neighbouring rows.  Prices are summed from its end to its
start, so each run knows what follows it, and then all runs choose their edits side by side:
the cheapest edits form a graph, its arcs are ranked by their first 1, 2, 4, ... letters, and
pointers doubled as often lead along the path of the lowest rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.workspace import materialize, task_count

BLANKS = " \t\n\v\f\r"
CLEAN, TRUNCATED, BLANK, DUPLICATE = range(4)
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3

#: What the repaired part of a conversation ends with.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a new or changed role, which is always the one that fits.
FITTING = np.array([USER, USER, ASSISTANT, USER])
#: By a row's initial (s, u, a or another), the state after keeping it; -1 where it doesn't fit.
INITIALS = "sua"
KEPT = np.array([[SYSTEM, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1], [-1, -1, -1, -1]])
#: Turns to insert at the end, by state.
CLOSING = np.array([0, 2, 1, 0])
NEVER = 1 << 40
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)

RUN = "run long, turns array<long>, roles array<string>, texts array<string>"


def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the neighbouring rows of a conversation in each batch."""
    run = TaskContext.get().partitionId() << 32
    for batch in batches:
        if batch.num_rows:
            ends = np.asarray(pc.run_end_encode(batch[0]).run_ends)
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, column) for column in batch.columns[1:]]
            numbers = pa.array(run + np.arange(len(ends)))
            run += len(ends)
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(offsets[:-1]), numbers, *lists], ["conv_id", "run", "turns", "roles", "texts"]
            )


def find_faults(roles: list[str], texts: list[str], repeated: list[dict] | None) -> list[int]:
    """The first fault of every row; ``repeated`` lists turns that stand in earlier runs."""
    seen = {(t["roles"], t["texts"]) for t in repeated or ()}
    faults = []
    for turn in zip(roles, texts):
        text = turn[1].rstrip(BLANKS)
        faults.append(BLANK if not text else DUPLICATE if turn in seen else CLEAN if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


def edit_costs(initials: np.ndarray, faults: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, ...]:
    """Costs up to the end when a row is deleted, kept or reroled, by state before it.

    ``later`` holds the costs after the row; its last axis is the state.
    """
    extra = np.where(faults == CLEAN, 0, np.where(faults == TRUNCATED, CUT_OFF, NEVER))[..., None]
    kept = KEPT[initials]
    keep = np.where(kept < 0, NEVER, np.take_along_axis(later, np.maximum(kept, 0), -1))
    return later + DELETE, keep + extra, later[..., FITTING] + REROLE + extra


def costs_to_end(initials: np.ndarray, faults: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """[run, row, state]: the least cost from a row on, given the costs ``after`` the run."""
    n, rows = initials.shape
    costs = np.empty((n, rows + 1, 4), np.int64)
    costs[:, rows] = after
    for i in range(rows - 1, -1, -1):
        best = np.minimum.reduce(edit_costs(initials[:, i], faults[:, i], costs[:, i + 1]))
        for _ in range(CLOSING.max()):
            best = np.minimum(best, best[:, FITTING] + INSERT)
        costs[:, i] = np.where((i < sizes)[:, None], best, costs[:, i + 1])
    return costs


def least_paths(source: np.ndarray, target: np.ndarray, letter: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The arcs of the path with the least letters from every start node, by prefix doubling.

    An arc with letter 0 ends a path and leads back to its own node.
    """

    def least() -> np.ndarray:
        order = np.lexsort((rank, source))
        return order[np.searchsorted(source[order], np.arange(source.max() + 1))]

    rank = letter.astype(np.int64)
    jumps = [least()[target]]
    while 1 << len(jumps) < length:
        rank = np.unique(rank * len(rank) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    path = least()[starts][:, None]
    for jump in reversed(jumps):
        path = np.stack([path, jump[path]], axis=2).reshape(len(path), -1)
    return path


def choose_edits(initials: np.ndarray, faults: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of the best edits of each run and the state after it, by state before it."""
    costs = costs_to_end(initials, faults, sizes, after)
    n, layers = costs.shape[:2]
    here, later = costs[:, :-1], costs[:, 1:]
    delete, keep, rerole = edit_costs(initials, faults, later)
    node = np.arange(n * layers * 4).reshape(n, layers, 4)
    state = np.broadcast_to(np.arange(4), here.shape)
    base, following = node[:, :-1, :1], node[:, 1:, :1]
    inside = (np.arange(layers - 1) < sizes[:, None])[..., None]
    ended = (np.arange(layers) >= sizes[:, None])[..., None] & np.ones(4, bool)
    arcs = [(ended, node, node)] + [
        (inside & (cost == here), node[:, :-1], goal)
        for cost, goal in [
            (delete, following + state), (here[..., FITTING] + INSERT, base + FITTING),
            (keep, following + KEPT[initials]), (rerole, following + FITTING),
        ]
    ]
    source = np.concatenate([at[which] for which, at, _ in arcs])
    target = np.concatenate([np.broadcast_to(goal, which.shape)[which] for which, _, goal in arcs])
    letter = np.repeat(np.arange(len(arcs)), [which.sum() for which, _, _ in arcs])
    # Two turns may be inserted before each row, and one more letter tells that the path has ended.
    path = least_paths(source, target, letter, node[:, 0].ravel(), 3 * layers)
    return LETTERS[letter[path]].reshape(n, 4, -1), (source[path[:, -1]] % 4).reshape(n, 4)


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of similar length together: their places, initials, faults and sizes."""
    roles, texts = batch["roles"].to_pylist(), batch["texts"].to_pylist()
    faults = [find_faults(*run) for run in zip(roles, texts, batch["repeated"].to_pylist())]
    sizes = np.array([len(r) for r in roles])
    classes = np.ceil(np.log2(sizes)).astype(int)
    for size in np.unique(classes):
        at = np.flatnonzero(classes == size)
        table = np.zeros((2, len(at), sizes[at].max()), np.int64)
        for i, run in enumerate(at):
            table[0, i, : sizes[run]] = [INITIALS.find(r[:1]) % 4 if r else 3 for r in roles[run]]
            table[1, i, : sizes[run]] = faults[run]
        yield at, table[0], table[1], sizes[at]


def run_prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least cost of every run for each state after it and before it."""
    for batch in batches:
        prices = np.zeros((batch.num_rows, 16), np.int64)
        for at, initials, faults, sizes in by_size(batch):
            ends = np.tile(np.where(np.eye(4, dtype=bool), 0, NEVER), (len(at), 1))
            costs = costs_to_end(*(np.repeat(x, 4, axis=0) for x in (initials, faults, sizes)), ends)
            prices[at] = costs[:, 0].reshape(len(at), 16)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["run"], pa.array(list(prices))], ["conv_id", "run", "prices"])


def price_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs after every run, from the last run of a conversation to the first."""
    last, after = object(), CLOSING * INSERT
    for batch in batches:
        found = []
        for conversation, prices in zip(batch[0].to_pylist(), batch[2].to_pylist()):
            if conversation != last:
                last, after = conversation, CLOSING * INSERT
            found.append(after)
            after = (np.reshape(prices, (4, 4)) + after[:, None]).min(axis=0)
        yield pa.RecordBatch.from_arrays([batch[1], pa.array(found, pa.list_(pa.int64()))], ["run", "after"])


def plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, and for each state before the run its edits and the state after it."""
    for batch in batches:
        after = np.array([a or CLOSING * INSERT for a in batch["after"].to_pylist()])
        faults, audits, states = ([None] * batch.num_rows for _ in range(3))
        for at, initials, found, sizes in by_size(batch):
            letters, ends = choose_edits(initials, found, sizes, after[at])
            for i, run in enumerate(at):
                faults[run] = found[i, : sizes[i]]
                audits[run] = [x.tobytes().rstrip(b"\0").decode() for x in letters[i]]
                states[run] = ends[i]
        new = [pa.array(faults), pa.array(audits), pa.array(states)]
        names = ["conv_id", "run", "turns", "roles", "texts"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *new], [*names, "faults", "audits", "states"])


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired runs, in order; the last one of a conversation has ``closing`` turns to add."""
    last, state, turn, initial = object(), START, None, None
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["conv_id"] != last:
                last, state, turn, initial = row["conv_id"], START, None, None
            turns = [t for t in [turn, *row["turns"]] if t is not None]
            steps = [b - a for a, b in zip(turns, turns[1:])]
            initials = [*([] if initial is None else [initial]), *(r[:1] for r in row["roles"])]
            pairs = [a + b for a, b in zip(initials, initials[1:])]
            audit = row["audits"][state]
            rows, repaired, cost = zip(row["roles"], row["texts"], row["faults"]), [], 0
            for letter in audit:
                role, text, fault = ("", "", CLEAN) if letter == "I" else next(rows)
                if letter == "D":
                    cost += DELETE
                    continue
                cost += (0 if letter == "K" else REROLE if letter == "R" else INSERT) + (CUT_OFF if fault == TRUNCATED else 0)
                state = KEPT[INITIALS.find(role[:1])][state] if letter == "K" else FITTING[state]
                repaired.append({"role": role if letter == "K" else ("user", "assistant")[state - USER], "text": text})
            found.append({
                "conv_id": last, "run": row["run"], "gaps": sum(max(s - 1, 0) for s in steps),
                "blank": row["faults"].count(BLANK), "duplicate": row["faults"].count(DUPLICATE),
                "truncated": row["faults"].count(TRUNCATED), "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
                "cost": cost, "audit": audit, "repaired": repaired, "closing": int(CLOSING[state]),
            })
            turn, initial = turns[-1] if turns else None, initials[-1]
        yield pa.RecordBatch.from_pylist(found, repaired_schema(batch.schema.field("conv_id").type))


def repaired_schema(key: pa.DataType) -> pa.Schema:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    numbers = [(c, pa.int64()) for c in REPORT]
    return pa.schema([("conv_id", key), ("run", pa.int64()), *numbers, ("audit", pa.string()), ("repaired", pa.list_(turn)), ("closing", pa.int64())])


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Repaired conversations in runs of rows, from ``turns`` (conv_id, turn, role, text).

    Returns conv_id, run (rises through a conversation), the run's part of gaps in the turn
    numbers, of blank, duplicate, truncated and illegally ordered rows and of the cost, audit
    (a letter for each edit), repaired (array of role and text) and closing: the turns still
    to insert if the conversation ends here.

    Rows are ordered by turn, null first, then role and text.  Null roles and texts count as
    one space.  Rows without conv_id form one conversation.  No rows give no runs.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "text"]
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.repartitionByRange(task_count(spark), *order).sortWithinPartitions(*order)
    runs = materialize(rows.mapInArrow(cut_runs, f"conv_id {key}, {RUN}"), spark, "runs")

    # Only conversations of several runs have turns to compare and costs to carry across them.
    several = F.count("*").over(Window.partitionBy("conv_id"))
    parts = runs.select("conv_id", "run").withColumn("n", several).where("n > 1").select("run")
    parts = materialize(runs.join(parts, "run"), spark, "parts")
    said = parts.select("conv_id", "run", F.explode(F.arrays_zip("roles", "texts")).alias("turn")).distinct()
    said = said.withColumn("first", F.min("run").over(Window.partitionBy("conv_id", "turn"))).where("run > first")
    repeated = said.groupBy("run").agg(F.collect_list("turn").alias("repeated"))
    repeated = materialize(repeated, spark, "repeated")
    prices = parts.join(repeated, "run", "left").mapInArrow(run_prices, f"conv_id {key}, run long, prices array<long>")
    prices = prices.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("run"))
    ends = prices.mapInArrow(price_ends, "run long, after array<long>")

    known = runs.join(repeated, "run", "left").join(ends, "run", "left")
    planned = known.mapInArrow(plan_edits, f"conv_id {key}, {RUN}, faults array<long>, audits array<string>, states array<long>")
    return planned.repartition("conv_id").sortWithinPartitions("conv_id", "run").mapInArrow(
        apply_edits, f"conv_id {key}, run long, {', '.join(c + ' long' for c in REPORT)}, "
        "audit string, repaired array<struct<role: string, text: string>>, closing long",
    )


def repair_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id in ``conversations``, summed up from its ``repaired`` runs.

    Returns conv_id, the sums of the runs' figures, the whole audit and repaired_sha256, the
    digest of the repaired turns as lines of role:text.  Texts pass through one at a time.
    Conversations without rows have zeros, no edits and the digest of an empty text.
    """

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = object(), None
        schema = None

        def total() -> pa.RecordBatch:
            sums, audit, digest, lines, closing = held
            for i in range(closing):
                role = "assistant" if i == closing - 1 else "user"
                digest.update(f"{chr(10) if lines + i else ''}{role}:".encode())
            sums["cost"] += closing * INSERT
            row = {"conv_id": last, **sums, "audit": "".join(audit) + "I" * closing, "repaired_sha256": digest.hexdigest()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            key = batch.schema.field("conv_id").type
            schema = pa.schema([("conv_id", key), *((c, pa.int64()) for c in REPORT), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            out = []
            for row in batch.to_pylist():
                if held is None or row["conv_id"] != last:
                    if held:
                        out.append(total())
                    last, held = row["conv_id"], [dict.fromkeys(REPORT, 0), [], hashlib.sha256(), 0, 0]
                for c in REPORT:
                    held[0][c] += row[c]
                held[1].append(row["audit"])
                for turn in row["repaired"]:
                    held[2].update(f"{chr(10) if held[3] else ''}{turn['role']}:{turn['text']}".encode())
                    held[3] += 1
                held[4] = row["closing"]
            if out:
                yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
        if held:
            yield total()

    key = repaired.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in REPORT)
    runs = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "run")
    found = runs.mapInArrow(close, f"conv_id {key}, {numbers}, audit string, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    nothing = {**dict.fromkeys(REPORT, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(v)).alias(c) for c, v in nothing.items())
    )

"""Chat formatting: repair the order of roles at the least cost, then render.

A legal conversation has at most one system turn, at the start, then user and assistant in
turn, the user first. For every conversation dynamic programming over these states finds
the cheapest way to make it legal: keep a turn, merge it into the one before, give it
another role, or put an empty turn in front of it.

A state's best costs over a stretch of turns form a small matrix, and matrices of adjoining
stretches combine. So turns are sorted across tasks, a conversation may span any number of
them, and only the matrices of conversations at the edges of tasks (two a task at most)
meet on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import checkpoint_root

START, ROLES = 0, ("", "system", "user", "assistant")
#: Legal next states.
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1.0, 2.0, 3.0, 0.5


def _moves(role: str | None) -> list[list[tuple[float, str, int]]]:
    """For a turn's role, per state before and after: cost, action, and the state of an inserted turn."""
    table = [[(inf, "", 0)] * len(ROLES) for _ in ROLES]
    for before in range(len(ROLES)):
        for after in range(1, len(ROLES)):
            known = role in ROLES[1:]
            name = 0.0 if role == ROLES[after] else RELABEL if known else NAME_UNKNOWN
            verb = "keep" if not name else "relabel"
            options = [(name, verb, 0)] if after in NEXT[before] else []
            if before == after:
                options.append((MERGE + name, "merge", 0))
            options += [(INSERT + name, f"insert, {verb}", u) for u in NEXT[before] if after in NEXT[u]]
            if options:
                table[before][after] = min(options)
    return table


_KNOWN_MOVES = {role: _moves(role) for role in (*ROLES[1:], None)}


def _of(role: str | None) -> list[list[tuple[float, str, int]]]:
    return _KNOWN_MOVES.get(role, _KNOWN_MOVES[None])


def _through(roles: list[str | None], costs: list[float]) -> tuple[list[float], list[list[int]]]:
    """Costs per state after the turns, from costs before them, and for each turn the best state before."""
    back = []
    for role in roles:
        moves = _of(role)
        best = [min((costs[b] + moves[b][a][0], b) for b in range(len(ROLES))) for a in range(len(ROLES))]
        costs = [c for c, _ in best]
        back.append([b for _, b in best])
    return costs, back


def _only(state: int) -> list[float]:
    return [0.0 if s == state else inf for s in range(len(ROLES))]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict]]]:
    """A task's conversations; its rows come sorted."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conversation, turns in groupby(rows, key=lambda r: r["conv_id"]):
        yield conversation, list(turns)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost matrices of a task's first and last conversation."""
    found: list[tuple] = []
    for conversation, turns in _conversations(batches):
        matrix = None if found else _matrix(turns)
        found = [*found[:1], (turns[0]["task"], conversation, turns, matrix)]
    if found:
        rows = [(task, c, matrix or _matrix(turns)) for task, c, turns, matrix in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.float64())))],
            ["task", "conv_id", "costs"],
        )


def _matrix(turns: list[dict]) -> list[float]:
    roles = [t["role"] for t in turns]
    return [c for s in range(len(ROLES)) for c in _through(roles, _only(s))[0]]


def _plan(edges: list) -> dict[tuple[int, int | None], tuple[int, int, bool]]:
    """For conversations that span tasks, per task: state before, state after, whether it ends there."""
    plan, n = {}, len(ROLES)
    for conversation, parts in groupby(sorted(edges, key=lambda e: e["task"]), key=lambda e: e["conv_id"]):
        parts = list(parts)
        if len(parts) > 1:
            costs, back = _only(START), []
            for part in parts:
                best = [min((costs[b] + part["costs"][b * n + a], b) for b in range(n)) for a in range(n)]
                costs = [c for c, _ in best]
                back.append([b for _, b in best])
            state = costs.index(min(costs))
            for i in range(len(parts) - 1, -1, -1):
                before = back[i][state]
                plan[parts[i]["task"], conversation] = before, state, i == len(parts) - 1
                state = before
    return plan


def _repaired(turns: list[dict], before: int, after: int | None, ends: bool) -> Iterator[dict]:
    """The turns with their new roles and rendered pieces."""
    costs, back = _through([t["role"] for t in turns], _only(before))
    state = costs.index(min(costs)) if after is None else after
    states = [state]
    for row in reversed(back):
        states.append(row[states[-1]])
    states.reverse()
    for i, turn in enumerate(turns):
        _, action, inserted = _of(turn["role"])[states[i]][states[i + 1]]
        role, text = ROLES[states[i + 1]], turn["text"] or ""
        if action == "merge":
            piece = f"\n{text}"
        else:
            piece = "" if states[i] == START else "<|im_end|>\n"
            piece += f"<|im_start|>{ROLES[inserted]}\n<|im_end|>\n" if inserted else ""
            piece += f"<|im_start|>{role}\n{text}"
        if ends and i == len(turns) - 1:
            piece += "<|im_end|>\n"
        yield {
            "conv_id": turn["conv_id"], "place": turn["place"], "turn": turn["turn"], "role": role, "action": action,
            "inserted": ROLES[inserted] or None, "rendered": piece,
        }


_REPAIRED = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("action", pa.string()),
     ("inserted", pa.string()), ("rendered", pa.string())]
)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations given as turns (conv_id, turn, role, text).

    Returns one row per turn: conv_id, place (its order), turn, role (repaired), action
    (keep, relabel, merge, or either of the first two after an insertion), inserted (the
    role of an empty turn put before it) and rendered. The pieces of a conversation,
    joined by place, are its text for training. Turns are ordered by number, ties by
    role and text. A null or unknown role takes the role that fits best; a null text is
    empty; a repeated row is one more turn of the same role, and so merged. Turns without
    a conv_id form one conversation. Markers inside texts are left as they are: encode
    texts so that they don't count as special tokens.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    # A checkpoint keeps tasks and their order as they are.
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("task", F.spark_partition_id().cast("long")).withColumn("place", F.monotonically_increasing_id())
    rows = rows.checkpoint()
    edges = rows.select("task", "conv_id", "role").mapInArrow(_edges, "task long, conv_id long, costs array<double>")
    plan = spark.sparkContext.broadcast(_plan(edges.collect()))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for conversation, members in _conversations(batches):
            before, after, ends = plan.value.get((members[0]["task"], conversation), (START, None, True))
            for row in _repaired(members, before, after, ends):
                ready.append(row)
                if len(ready) == 5000:
                    yield pa.RecordBatch.from_pylist(ready, schema=_REPAIRED)
                    ready = []
        yield pa.RecordBatch.from_pylist(ready, schema=_REPAIRED)

    return rows.mapInArrow(
        repair, "conv_id long, place long, turn long, role string, action string, inserted string, rendered string"
    )


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole conversations table, repaired and rendered."""
    return format_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))

"""Cheapest repair of conversations whose turns are damaged.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant; or nothing at all. Rows may be kept, given
another speaker, deleted, and empty ones inserted. Which edits are cheapest is a shortest
path through an acyclic graph of rows and expected speakers.

One integer per path says everything: its high digits are the cost, its low digits spell
the edits from left to right, three bits each, with zeros after the last. So the smaller
integer is the cheaper path, or of equally cheap ones that with the first audit in ASCII
order, and the winner's digits are read back as its audit. Long conversations are solved
in runs of rows, from the last to the first, so that integers keep a fixed width: behind a
run only costs matter, for two ways through it always differ in some edit.

Spark finds the faults with windows. The solver sees one letter per turn, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.llm.common import map_rows, materialize
from hookline.llm.digests import joined_sha256

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Digits of the edits; their order is that of the letters.
EDITS = "\0DIKR"
BITS = 3
# Rows solved together, and the width of their edits: each row's own and two insertions before it.
RUN = 64
WIDTH = BITS * (3 * RUN + 2)
LOW = (1 << WIDTH) - 1
NEVER = 1 << (WIDTH + 62)

# What has been said: nothing, a system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
# Who speaks next if not a system turn.
NEXT = (USER, USER, ASSISTANT, USER)
ENDS = (0, NEVER, NEVER, 0)
SPEAKERS = {USER: "u", ASSISTANT: "a"}

# A row's letter tells its speaker's initial and whether it is sound, cut off, or has to go.
LETTERS = "abcdefghijkl"
INITIALS = "sua"
BLOCK = 4096


def _before(edit: str, cost: int, rest: int) -> int:
    """The path that starts with ``edit`` and goes on with ``rest``."""
    return ((rest >> WIDTH) + cost << WIDTH) | EDITS.index(edit) << WIDTH - BITS | (rest & LOW) >> BITS


def _with_insertions(paths: list[int]) -> list[int]:
    """Paths from each state that may insert up to two turns first; more never pay."""
    for _ in range(2):
        paths = [min(p, _before("I", INSERT, paths[NEXT[s]])) for s, p in enumerate(paths)]
    return paths


def _keep(state: int, letter: int) -> int | None:
    """The state after a row kept as it is, if it may stand there."""
    initial = letter // 3
    if initial == 0:
        return SYSTEM if state == START else None
    after = initial + 1
    return after if initial < 3 and NEXT[state] == after else None


def _solve_run(run: list[int], after: list[int]) -> list[int]:
    """The best path from each state through a run of rows, given those behind it."""
    paths = after
    for letter in reversed(run):
        fault, new = letter % 3, []
        for state in range(4):
            best = _before("D", DELETE, paths[state])
            if fault < 2:
                extra = TRUNCATED if fault else 0
                best = min(best, _before("R", RENAME + extra, paths[NEXT[state]]))
                kept = _keep(state, letter)
                if kept is not None:
                    best = min(best, _before("K", extra, paths[kept]))
            new.append(best)
        paths = _with_insertions(new)
    return paths


def _edits(path: int) -> Iterator[str]:
    for at in range(WIDTH - BITS, -1, -BITS):
        digit = path >> at & 7
        if not digit:
            return
        yield EDITS[digit]


def cheapest_edits(letters: str) -> tuple[int, str, str]:
    """Cost and edits of the cheapest repair, and per edit the new speaker (``u``, ``a``) or ``-``."""
    rows = [LETTERS.index(x) for x in letters]
    paths, runs = _with_insertions(list(ENDS)), []
    for first in range((len(rows) - 1) // RUN * RUN, -1, -RUN):
        last = first + RUN >= len(rows)
        behind = paths if last else [p >> WIDTH << WIDTH for p in paths]
        paths = _solve_run(rows[first : first + RUN], behind)
        runs.append((first, paths))
    state, audit, speakers = START, [], []
    for first, found in reversed(runs):
        at = first
        for edit in _edits(found[state]):
            if edit in "RI":
                state = NEXT[state]
            elif edit == "K":
                state = _keep(state, rows[at])
            at += edit != "I"
            audit.append(edit)
            speakers.append(SPEAKERS[state] if edit in "RI" else "-")
    return paths[START] >> WIDTH, "".join(audit), "".join(speakers)


@dataclass
class Repair:
    """``conversations`` has one row of findings each; ``turns`` the repaired turns, by ``step``."""

    conversations: DataFrame
    turns: DataFrame


def _count(condition: Column) -> Column:
    return F.sum(condition.cast("long"))


def _joined(order: str, text: str) -> Column:
    """The group's texts as one, in order."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda p: p[text]), "")


def _findings(turns: DataFrame) -> DataFrame:
    """Turns in order (``at``, from 1) with their faults and letters."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    placed = turns.select("conv_id", "turn", *said).withColumn("at", F.row_number().over(order).cast("long"))
    in_order, same = Window.partitionBy("conv_id").orderBy("at"), Window.partitionBy("conv_id", "role", "text").orderBy("at")
    initial = F.substring("role", 1, 1)
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    repeated = ~F.col("blank") & (F.row_number().over(same) > 1)
    cut_off = ~F.col("blank") & ~F.col("duplicate") & ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    pair = F.concat(F.lag(initial).over(in_order), initial)
    speaker = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), initial) * F.length(initial), F.lit(0)), F.lit(4)) - 1
    fault = F.when(F.col("blank") | F.col("duplicate"), 2).when(F.col("truncated"), 1).otherwise(0)
    return (
        placed.withColumn("blank", blank).withColumn("duplicate", repeated).withColumn("truncated", cut_off)
        .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)))
        .withColumn("letter", F.substr(F.lit(LETTERS), speaker * 3 + fault + 1, F.lit(1)))
    )


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair ``turns`` (conv_id long, turn, role, text) with the cheapest edits.

    Turns follow ``turn``, null first, then role and text; null roles and texts count as
    empty. A turn has at most one fault: ``blank`` without a visible character,
    ``duplicate`` if role and text came before, ``truncated`` if the text does not end a
    sentence. The first two are always deleted. Only the roles' initials matter; a role
    that starts otherwise than s, u or a, or is empty, cannot stay.

    Findings per conversation: ``gaps`` (missing turn numbers), the number of each fault,
    ``illegal`` (neighbours that may not follow each other), ``cost`` and ``audit`` (the
    edits' initials: Delete, Insert, Keep, Rename). Repaired turns hold conv_id, step,
    edit, role and text. An empty table gives two empty ones.
    """
    found = materialize(_findings(turns), "turn-faults")
    counts = [_count(F.col(c)).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "new_turn")]
    blocks = found.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        *counts, F.min("turn").alias("low"), F.max("turn").alias("high"), _joined("at", "letter").alias("letters")
    )
    whole = blocks.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        _joined("block", "letters").alias("letters"),
    )

    def solve(rows: dict[str, list]) -> dict[str, list]:
        solved = [cheapest_edits(x) for x in rows.pop("letters")]
        return {**rows, **dict(zip(("cost", "audit", "speakers"), map(list, zip(*solved))))}

    columns = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, letters string"
    schema = columns.replace("letters string", "cost long, audit string, speakers string")
    solved = materialize(map_rows(whole.select(*(c.split()[0] for c in columns.split(", "))), solve, schema), "repairs")

    edits = solved.select("conv_id", F.posexplode(F.arrays_zip(F.split("audit", "").alias("edit"), F.split("speakers", "").alias("speaker"))))
    steps = edits.select("conv_id", F.col("pos").alias("step"), "col.edit", "col.speaker").where("edit <> ''")
    so_far = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.withColumn("at", _count(F.col("edit") != "I").over(so_far)).where("edit <> 'D'")
    rows = steps.where("edit <> 'I'").join(found.select("conv_id", "at", "role", "text"), ["conv_id", "at"])
    empty = steps.where("edit = 'I'").withColumn("role", F.lit("")).withColumn("text", F.lit(""))
    role = F.when(F.col("speaker") == "u", "user").when(F.col("speaker") == "a", "assistant").otherwise(F.col("role"))
    return Repair(solved.drop("speakers"), rows.unionByName(empty).select("conv_id", "step", "edit", role.alias("role"), "text"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Findings for every ``conv_id`` of ``conversations``, with the SHA-256 of its repaired ``role:text`` lines."""
    repair = repair_conversations(turns)
    lines = repair.turns.select("conv_id", "step", F.concat_ws(":", "role", "text").alias("text"))
    digests = joined_sha256(lines, ["conv_id"], "step", "\n")
    every = conversations.select("conv_id").distinct().join(repair.conversations, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )

"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A conversation is sound when its roles read "an optional system turn, then
pairs of user and assistant".  Every turn is kept (free), given the role that
fits (2) or deleted (3), and empty turns may be inserted (2).  Blank turns and
repeated ones must go; a turn that ends in the middle of a sentence costs 1
unless it is deleted.  The cheapest list of edits is found by depth-first
branch and bound; of equally cheap lists the first in ASCII order wins.

Only two letters a turn take part in the search.  Texts stay in Spark, where
turns are put in order by a sort that may spill, so a very long conversation
needs no task that holds its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.session import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
REPORT_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# What may follow: 0 nothing yet, 1 a system turn, 2 a user turn, 3 an assistant turn.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WRITTEN = "uuau"  # the role that an edit can write after each
SOUND_ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}


def _suffix_bounds(turns: list[tuple[str, str]]) -> list[list[int]]:
    """The least cost of all that follows, for each turn and each role before it."""
    after = [0, 2 * INSERT, INSERT, 0]
    bounds = [after]
    for role, fault in reversed(turns):
        now = [DELETE + cost for cost in after]
        if fault not in "bd":
            extra = CUT_OFF if fault == "t" else 0
            for before, follows in enumerate(FOLLOWS):
                changed = REROLE + extra + after[follows[WRITTEN[before]]]
                kept = extra + after[follows[role]] if role in follows else changed
                now[before] = min(now[before], kept, changed)
        for _ in WRITTEN:  # inserted turns lead from one role to the next
            now = [min(cost, INSERT + now[FOLLOWS[b][WRITTEN[b]]]) for b, cost in enumerate(now)]
        bounds.append(now)
        after = now
    return bounds[::-1]


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits (``K``eep, ``R``erole, ``D``elete, ``I``nsert) that make a conversation sound.

    ``turns`` has a role initial and a fault (``b``lank, ``d``uplicate,
    ``t``runcated or ``-``) each.  Edits are tried in ASCII order, so the first
    list found at a cost is the one to return, and a later way to the same
    turn and role is only worth following if it costs less.
    """
    bounds = _suffix_bounds(turns)
    best, edits = bounds[0][0] + 1, None  # a repair at the first bound exists
    reached: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, 0, 0, None)]
    while stack:
        at, before, cost, path = stack.pop()
        if cost + bounds[at][before] >= best or reached.get((at, before), best) <= cost:
            continue
        reached[at, before] = cost
        if at == len(turns) and before in SOUND_ENDS:
            best, edits = cost, path
            continue
        written = FOLLOWS[before][WRITTEN[before]]
        insert = (at, written, cost + INSERT, (path, "I"))
        if at == len(turns):
            stack.append(insert)
            continue
        role, fault = turns[at]
        extra = CUT_OFF if fault == "t" else 0
        if fault not in "bd":
            stack.append((at + 1, written, cost + REROLE + extra, (path, "R")))
            if role in FOLLOWS[before]:
                stack.append((at + 1, FOLLOWS[before][role], cost + extra, (path, "K")))
        stack += [insert, (at + 1, before, cost + DELETE, (path, "D"))]
    letters = []
    while edits:
        edits, letter = edits
        letters.append(letter)
    return best, "".join(reversed(letters))


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the result: the place of the turn it comes from, and its new role if it has one."""
    out, at, before = [], 0, 0
    for edit in audit:
        if edit != "D":
            role = turns[at][0] if edit == "K" else WRITTEN[before]
            out.append((None if edit == "I" else at, None if edit == "K" else ROLES[role]))
            before = FOLLOWS[before][role]
        at += edit != "I"
    return out


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        illegal, costs, audits, results = [], [], [], []
        for codes in batch.column("codes").to_pylist():
            turns = list(zip(codes[::2], codes[1::2]))
            cost, audit = cheapest_repair(turns)
            illegal.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(codes[::2], codes[2::2])))
            costs.append(cost)
            audits.append(audit)
            results.append([{"at": at, "role": role} for at, role in repaired_turns(turns, audit)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
             pa.array(results, turn)], ["conv", "illegal", "cost", "audit", "turns"])


def _marked_turns(conversations: DataFrame) -> DataFrame:
    """``(conv, turn, role, text, at, code)``: turns in order, each with its role initial and first fault."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = conversations.select(F.struct("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
                                role.alias("role"), text.alias("text"))
    ordered = Window.partitionBy("conv").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv", "role", "text").orderBy("at")
    shown = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(shown == "", "b").when(F.row_number().over(same) > 1, "d")
             .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "t").otherwise("-"))
    initial = F.substring("role", 1, 1)
    return (rows.withColumn("at", F.row_number().over(ordered) - 1)
            .withColumn("new_turn", F.coalesce(F.col("turn") != F.lag("turn").over(ordered), F.col("turn").isNotNull()))
            .withColumn("fault", fault)
            .withColumn("code", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), "fault")))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of ``conversations`` and a report of what was wrong.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are left
    out.  Turns are taken by ``turn``, nulls first; equal ones by role and
    text.  A null role or text counts as one space, so a turn without text is
    blank.  A null ``conv_id`` is a conversation of its own.

    The turns are ``(conv_id, place, role, text)`` with places from 0.  The
    report is ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit)``: turn numbers that are missing, turns by their first fault,
    neighbours whose roles can't follow each other, and the edits' cost and
    initials.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    turns = _marked_turns(conversations).checkpoint()
    count = lambda fault: F.count_if(F.col("fault") == fault)
    codes = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "code"))), lambda t: t["code"]), "")
    summary = turns.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"), codes.alias("codes"))
    repairs = (summary.select("conv", "codes").mapInArrow(
        _repairs, f"conv {summary.schema['conv'].dataType.simpleString()}, illegal long, cost long, audit string, "
                  "turns array<struct<at: int, role: string>>").checkpoint())
    report = (summary.drop("codes").join(repairs.drop("turns"), "conv")
              .select("conv.conv_id", *REPORT_COUNTS, "audit"))
    edited = (repairs.select("conv", F.posexplode("turns").alias("place", "edit"))
              .select("conv", "place", "edit.at", F.col("edit.role").alias("new_role")))
    repaired = (edited.join(turns.select("conv", "at", "role", "text"), ["conv", "at"], "left")
                .select("conv.conv_id", "place", F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    return repaired, report


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for new, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
            if digest is None or new != conv:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = new, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.schema.field("conv").type),
                                          pa.array([d[1] for d in done], pa.string())], ["conv", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv], batch.schema.field("conv").type),
                                          pa.array([digest.hexdigest()])], ["conv", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv, sha256)`` of each conversation's ``role:text`` lines, read in order and never held together.

    ``conv`` is a struct of the ``conv_id``, so that a null one joins as well.
    """
    lines = repaired.select(F.struct("conv_id").alias("conv"), "place", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv").sortWithinPartitions("conv", "place")
            .mapInArrow(_digests, f"conv {lines.schema['conv'].dataType.simpleString()}, sha256 string"))


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The report with a digest of every repaired conversation, for each different ``conv_id`` of ``conv_ids``.

    Conversations without any turn have zeros, no edits and the digest of the
    empty string.
    """
    repaired, report = repair_conversations(conversations)
    known = conv_ids.select(F.struct("conv_id").alias("conv")).distinct()
    return (known.join(report.withColumn("conv", F.struct("conv_id")).drop("conv_id"), "conv", "left")
            .join(conversation_digests(repaired), "conv", "left")
            .select("conv.conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in REPORT_COUNTS),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))

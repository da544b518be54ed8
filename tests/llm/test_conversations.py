"""Conversation repair against an exhaustive search.  All turns are invented for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from trackwise.llm import conversations
from trackwise.llm.conversations import cheapest_repair

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list]:
    """Every list of edits with at most three inserted turns in a row, the best one and its result."""
    best = None
    options = [["D"] if fault in "bd" else ["D", "K", "Ru", "Ra"] for _, fault in turns]
    inserts = ["", "u", "a", "ua", "au", "uau", "aua"]
    for edits in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            if sum(map(len, added)) > 3:
                continue
            audit, roles, cost, result = "", "", 0, []
            for i in range(len(turns) + 1):
                audit += "I" * len(added[i])
                roles += added[i]
                result += [(None, r) for r in added[i]]
                if i < len(turns):
                    edit = edits[i]
                    audit += edit[0]
                    cost += COSTS[edit[0]] + (turns[i][1] == "t" and edit != "D")
                    if edit != "D":
                        roles += turns[i][0] if edit == "K" else edit[1]
                        result.append((i, None if edit == "K" else edit[1]))
            cost += 2 * sum(map(len, added))
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, result
    return best


@pytest.mark.parametrize("seed", range(60))
def test_search_finds_the_cheapest_edits(seed):
    rng = random.Random(seed)
    turns = [(rng.choice("suuaa-"), rng.choice("---tbd")) for _ in range(rng.randint(0, 4))]
    cost, audit, result = plain_repair(turns)
    assert cheapest_repair(turns) == (cost, audit)
    assert conversations.repaired_turns(turns, audit) == [
        (at, role and {"u": "user", "a": "assistant"}[role]) for at, role in result]


def test_long_conversation_ends_in_time():
    rng = random.Random(1)
    turns = [(rng.choice("sua-"), rng.choice("--tbd")) for _ in range(50_000)]
    cost, audit = cheapest_repair(turns)
    assert len(audit.replace("I", "")) == len(turns)
    assert cost == sum(COSTS[e] for e in audit) + sum(
        fault == "t" and e != "D" for (_, fault), e in zip(turns, audit.replace("I", "")))


def test_report_and_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 0, "user", "Hello there"), (2, 1, "user", "Hello there"), (2, 5, "assistant", "Hi! \n"), (2, None, None, "x."),
        (3, 0, "assistant", None), (3, 0, "assistant", None), (4, 3, "tool", "\t"), (4, 3, "", "a?"), (4, 4, "user", "Ünd."),
        (None, 0, "user", "No id."), (None, 1, "assistant", "No id."),
        *((5, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(700)),
    ]
    table = spark.createDataFrame([(*r, "en") for r in rows], "conv_id long, turn long, role string, text string, at string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, 5, 9, None)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair_report(table.repartition(4), ids).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert set(got) == {1, 2, 3, 4, 5, 9, None}
    for conv, row in got.items():
        turns, seen, codes, faults = sorted(by_conv[conv]), set(), [], Counter()
        for known, turn, role, text in turns:
            shown = text.strip(" \t\n\x0b\x0c\r")
            fault = "b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else "-"
            seen.add((role, text))
            faults[fault] += 1
            codes.append((role[:1] if role[:1] in ("s", "u", "a") else "-", fault))
        cost, audit, result = plain_repair(codes) if len(codes) < 5 else (0, "K" * len(codes), [(i, None) for i in range(len(codes))])
        lines = [(("user" if r == "u" else "assistant") if r else turns[i][2]) + ":" + ("" if i is None else turns[i][3])
                 for i, r in result]
        numbers = {t for known, t, _, _ in turns if known}
        assert (row.blank, row.duplicate, row.truncated, row.cost, row.audit) == (faults["b"], faults["d"], faults["t"], cost, audit)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(codes, codes[1:]))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired, report = conversations.repair_conversations(empty)
    assert repaired.count() == report.count() == 0

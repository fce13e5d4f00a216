"""The cheapest repair of a conversation against a search through all of them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from nerforge.llm.conversations import Search, repair_conversations, summarise_repairs

SPACE = " \t\n\v\f\r"


def cheapest(rows):
    """(cost, letters, repaired lines) over every way to edit (role, text, fault) rows, at most two new rows at a place."""
    best = None
    full = {"u": "user", "a": "assistant"}

    def legal(initials):
        rest = initials[1:] if initials[:1] == "s" else initials
        return not initials or bool(rest) and rest == "ua" * (len(rest) // 2)

    def extend(k, cost, letters, lines):
        nonlocal best
        if best and cost > best[0]:
            return
        if k == len(rows):
            for new in ("", "u", "a", "ua", "au"):
                whole = [*lines, *[f"{full[c]}:" for c in new]]
                found = (cost + 5 * len(new), letters + "I" * len(new), whole)
                if legal("".join(x[:1] for x in whole)) and (best is None or found[:2] < best[:2]):
                    best = found
            return
        role, text, fault = rows[k]
        extend(k + 1, cost + 2, letters + "D", lines)
        if fault in ("blank", "duplicate"):
            return
        for new in ("", "u", "a", "ua", "au"):
            for edit, name in (("K", role), ("R", "user"), ("R", "assistant")):
                extend(k + 1, cost + 5 * len(new) + (edit == "R") + 5 * (fault == "truncated"), letters + "I" * len(new) + edit,
                       [*lines, *[f"{full[c]}:" for c in new], f"{name}:{text}"])

    extend(0, 0, "", [])
    return best


def expected(rows):
    """What the summary says of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, judged = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        judged.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None))
        seen.add((role, text))
    turns = [r[0] for r in rows if r[0] is not None]
    cost, letters, lines = cheapest(judged)
    faults = [f for _, _, f in judged]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns with every kind of damage, among them null ones."""
    draw = random.Random(5)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "It is", " \t", "", None, "So. ", "é.\n", "And then"]
    return [(c, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for c in range(150) for _ in range(draw.randint(1, 5))]


def test_repairs_are_the_cheapest(spark, rows):
    found = summarise_repairs(repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    groups = defaultdict(list)
    for c, *row in rows:
        groups[c].append(row)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {c: expected(g) for c, g in groups.items()}


def test_edits_name_the_rows(spark):
    """Made-up turns: a missing answer, a truncated last one, another column with a clashing name."""
    rows = [("a", 1, "user", "Hello.", 0), ("a", 2, "user", "Are you there?", 0), ("a", 3, "assistant", "Yes.", 0), (None, 7, "user", "Cut of", 0)]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, edit int")).collect()
    kept = {k: [(r["edit"], r["turn"], r["fault"], r["new_role"]) for r in g] for k, g in groupby(got, key=lambda r: r["conv_id"])}
    assert kept == {"a": [("D", 1, None, None), ("K", 2, None, "user"), ("K", 3, None, "assistant")], None: [("D", 7, "truncated", None)]}
    assert summarise_repairs(repair_conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, edit int").filter(F.lit(False)))).count() == 0


def test_open_edits_stay_few():
    """A sound conversation of any length is settled as it goes."""
    search, most, settled = Search(), 0, 0
    for k in range(20_000):
        settled += len(list(search.take("ua"[k % 2], k % 50 == 7, k % 31 == 3)))
        most = max(most, search.rows - settled)
    assert most < 40

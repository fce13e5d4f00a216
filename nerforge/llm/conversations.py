"""Repair of damaged conversations by the cheapest edits that restore a legal order of roles.

Rows are kept, given another role, deleted, or joined by new empty ones, so that a
conversation is an optional system row followed by pairs of user and assistant. A Viterbi
search runs over the rows in order, with one survivor for each state: nothing yet, after the
system row, after a user, after an assistant. The survivors' edits form a tree of
backpointers. Its nodes count their children; a node whose count drops to nothing goes, and
once the root has one child left, all survivors agree on that edit and it is returned. So a
conversation of any length streams through with only its open rows in memory.

Among equally cheap repairs the one whose edits come first in binary order wins. Survivors
are ranked by all their open edits, so a tie is settled as if these were compared as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"

#: What each edit costs, and what an undeleted truncated row adds.
COSTS, TRUNCATED = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}, 5

ROLES = {"s": "system", "u": "user", "a": "assistant"}

#: States: nothing yet, after the system row, after a user, after an assistant; where each initial leads.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
DONE = (0, 3)

#: From any state, the end of any other one's repair can be had for at most two rows more. A survivor that is dearer than that is given up.
TURNING = 2 * COSTS[INSERT]

SPACE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}


class Node:
    """An open edit: its letters, the row that it is about, the roles that it gives, and its living children."""

    __slots__ = ("parent", "edit", "row", "roles", "children")

    def __init__(self, parent: Node | None, edit: str, row: int, roles: str) -> None:
        self.parent, self.edit, self.row, self.roles, self.children = parent, edit, row, roles, []
        if parent:
            parent.children.append(self)

    def release(self) -> None:
        node = self
        while not node.children and node.parent:
            node.parent.children.remove(node)
            node = node.parent


@cache
def moves(state: int, initial: str, must_go: bool) -> list[tuple[str, str, int, int]]:
    """(edits, roles, next state, cost) for one row: up to two new rows in front of it, then the row itself."""
    found, edits, roles, cost = [(DELETE, "", state, COSTS[DELETE])], "", "", 0
    for _ in range(0 if must_go else 3):
        for role, after in NEXT[state].items():
            if role == initial:
                found.append((edits + KEEP, roles + role, after, cost + COSTS[KEEP]))
            elif role != "s":
                found.append((edits + REROLE, roles + role, after, cost + COSTS[REROLE]))
        role = "a" if state == 2 else "u"
        edits, roles, cost, state = edits + INSERT, roles + role, cost + COSTS[INSERT], NEXT[state][role]
    return found


@cache
def endings(state: int) -> tuple[int, str, str]:
    """(cost, edits, roles) that bring a state to a legal end."""
    roles = {1: "ua", 2: "a"}.get(state, "")
    return COSTS[INSERT] * len(roles), INSERT * len(roles), roles


class Search:
    """The survivors of one conversation."""

    def __init__(self) -> None:
        self.root = Node(None, "", -1, "")
        self.survivors = {0: (0, 0, self.root)}
        self.rows = 0

    def take(self, initial: str, must_go: bool, truncated: bool) -> Iterator[Node]:
        """Add a row; return the edits that are settled by now."""
        best: dict[int, tuple] = {}
        for state, (cost, rank, node) in self.survivors.items():
            for edits, roles, after, price in moves(state, initial, must_go):
                found = (cost + price + (TRUNCATED if truncated and edits != DELETE else 0), rank, edits, roles, node)
                if after not in best or found[:3] < best[after][:3]:
                    best[after] = found
        limit = min(found[0] for found in best.values()) + TURNING
        # Ranks by the edits before, then by the new ones; these end with the row's own edit, so none begins another.
        ranked = sorted((found[1], found[2], state) for state, found in best.items() if found[0] <= limit)
        before = [node for _, _, node in self.survivors.values()]
        self.survivors = {state: (best[state][0], rank, Node(best[state][4], edits, self.rows, best[state][3])) for rank, (_, edits, state) in enumerate(ranked)}
        self.rows += 1
        for node in before:
            node.release()
        return self.settled()

    def settled(self) -> Iterator[Node]:
        while len(self.root.children) == 1 and self.root.children[0].children:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root

    def end(self) -> Iterator[Node]:
        """The rest of the cheapest repair."""
        def whole(state: int) -> tuple:
            cost, rank, _ = self.survivors[state]
            return cost + endings(state)[0], rank, endings(state)[1]

        state = min(self.survivors, key=whole)
        node, path = self.survivors[state][2], []
        _, edits, roles = endings(state)
        if edits:
            path.append(Node(None, edits, -1, roles))
        while node is not self.root:
            path.append(node)
            node = node.parent
        return reversed(path)


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows (conversation, step, edit, turn, role, text, fault, new_role): the edits of each conversation, in order.

    step numbers the edits from 1. edit is K (keep), R (another role), D (delete) or I (a new
    row without text); new_role is null for deleted rows, turn and role for new ones. fault is
    the first that holds: blank (no text but white space), duplicate (role and text occurred
    before), truncated (the text does not end in ``.``, ``!`` or ``?``), or null. Blank and
    duplicate rows have to go.

    Rows are taken by turn, nulls first; equal turns by role and text. Null roles and texts
    count as empty, a null conversation as one of its own. Roles go by their first letter.
    The rows of a conversation come out of one task, in order: only what the search has yet
    to settle is held in memory.
    """
    placed = (rows.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                          F.coalesce(F.col(text), F.lit("")).alias("text"))
              .repartition("conversation")
              # The window keeps to the partitions above, so the texts are moved once.
              .withColumn("again", F.row_number().over(Window.partitionBy("conversation", F.xxhash64("text"), "role", "text").orderBy("turn")) > 1)
              .sortWithinPartitions("conversation", "turn", "role", "text", "again"))
    names = [conversation, "step", "edit", "turn", "role", "text", "fault", "new_role"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, now, waiting, step, out = None, None, {}, 0, []

        def written(nodes: Iterator[Node]) -> None:
            nonlocal step
            for node in nodes:
                for k, edit in enumerate(node.edit):
                    step += 1
                    of = waiting.pop(node.row) if edit != INSERT else (None, None, "", None)
                    out.append((now, step, edit, *of, ROLES[node.roles[k]] if edit in (REROLE, INSERT) else of[1] if edit == KEEP else None))

        def batch_out() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        types = None
        for batch in batches:
            types = types or [batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
            for key, at, who, what, again in zip(*(batch.column(c).to_pylist() for c in ("conversation", "turn", "role", "text", "again")), strict=True):
                if search is None or key != now:
                    if search:
                        written(search.end())
                    search, now, waiting, step = Search(), key, {}, 0
                end = what.rstrip(SPACE)[-1:]
                fault = "blank" if not end else "duplicate" if again else None if end in ".!?" else "truncated"
                waiting[search.rows] = (at, who, what, fault)
                written(search.take(who[:1], fault in ("blank", "duplicate"), fault == "truncated"))
            yield batch_out()
            out.clear()
        if search:
            written(search.end())
            yield batch_out()

    kind = placed.schema["conversation"].dataType.simpleString()
    return placed.mapInArrow(repair, f"`{conversation}` {kind}, step long, edit string, turn long, role string, text string, fault string, new_role string")


def summarise_repairs(edits: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, cost, the edits' letters and a hash of the repaired text.

    gaps counts the turns missing between the first and the last, null turns aside; illegal
    the neighbouring roles that no legal conversation has side by side. repaired_sha256 is
    taken over ``role:text`` lines. The edits have to come as that function returns them,
    each conversation whole and in order; the rows pass through one by one.
    """
    counted = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, kind = [], None
        for batch in batches:
            kind = kind or batch.schema.field(conversation).type
            rows = zip(*(batch.column(c).to_pylist() for c in (conversation, "step", "edit", "turn", "role", "text", "fault", "new_role")), strict=True)
            for key, step, edit, turn, role, text, fault, new_role in rows:
                if step == 1:
                    n, letters, digest, last_turn, last_role, joint = dict.fromkeys(counted, 0), [], hashlib.sha256(), None, None, ""
                    done.append((key, n, letters, digest))
                letters.append(edit)
                n["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
                if edit != INSERT:
                    if fault:
                        n[fault] += 1
                    if turn is not None:
                        n["gaps"] += max(0, turn - last_turn - 1) if last_turn is not None else 0
                        last_turn = turn
                    n["illegal"] += last_role is not None and last_role[:1] + role[:1] not in LEGAL
                    last_role = role
                if new_role is not None:
                    digest.update(f"{joint}{new_role}:{text}".encode())
                    joint = "\n"
            yield finished(done[:-1], kind)
            del done[:-1]
        if done:
            yield finished(done, kind)

    def finished(done: list, kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], kind), *[pa.array([d[1][c] for d in done], pa.int64()) for c in counted],
             pa.array(["".join(d[2]) for d in done], pa.string()), pa.array([d[3].hexdigest() for d in done], pa.string())],
            [conversation, *counted, "audit", "repaired_sha256"])

    kind = edits.schema[conversation].dataType.simpleString()
    return edits.mapInArrow(summarise, f"`{conversation}` {kind}, {', '.join(f'{c} long' for c in counted)}, audit string, repaired_sha256 string")

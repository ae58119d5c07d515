"""The cheapest edits that turn damaged conversations into a well-formed exchange of turns.

A well-formed conversation may open with a system turn; then user and assistant take turns, and the assistant has
the last word. An empty one is well formed too. Each row is kept, given another role or deleted, and empty turns
may be inserted. Of all cheapest ways the one whose audit (the initials of its edits in order) is the least stays.

The search goes through a conversation once. It holds the best way to each place a conversation can stand at. Ways are
linked nodes that share their beginnings; each node knows its ancestors 1, 2, 4, ... steps back and a rolling
hash of its audit, so two ways of equal cost are compared by searching for the point where they part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Costs of edits by initial. A row whose text breaks off costs more unless it is deleted.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
TRUNCATED_COST = 5

#: Where a conversation can stand: before its first turn, or after a turn of one of the roles.
START, SYSTEM, USER, ASSISTANT = range(4)

#: Rows of one conversation after which those already decided are handed on.
HELD = 1024

_SPACE = " \t\n\v\f\r"
_PRIME = (1 << 61) - 1


class Node:
    """The last edit of a way, linked to the edits before it."""

    __slots__ = ("letter", "depth", "hash", "ups")

    def __init__(self, letter: str = "", parent: Node | None = None):
        self.letter, self.depth, self.hash, self.ups = letter, 0, 0, []
        if parent is not None:
            self.depth, self.hash = parent.depth + 1, (parent.hash * 1_000_003 + ord(letter)) % _PRIME
            self.ups.append(parent)
            while len(self.ups) <= len(self.ups[-1].ups):
                self.ups.append(self.ups[-1].ups[len(self.ups) - 1])


def lifted(node: Node, depth: int) -> Node:
    """The ancestor at a depth, or the node itself if it is no deeper."""
    while node.depth > depth:
        node = node.ups[(node.depth - depth).bit_length() - 1]
    return node


def parting(a: Node, b: Node, same: Callable[[Node, Node], bool]) -> tuple[Node, Node]:
    """The first nodes at which two different ways of one length part."""
    for k in reversed(range(len(a.ups))):
        if k < len(a.ups) and not same(a.ups[k], b.ups[k]):
            a, b = a.ups[k], b.ups[k]
    return a, b


def precedes(a: Node, b: Node) -> bool:
    """Whether the audit of ``a`` is less than that of ``b``. Equal audits are the same node."""
    one, two = lifted(a, b.depth), lifted(b, a.depth)
    if one is two:
        return a.depth < b.depth
    if one.hash != two.hash:
        first, second = parting(one, two, lambda x, y: x.hash == y.hash)
        if first.ups[0] is second.ups[0]:
            return first.letter < second.letter
    first, second = parting(one, two, lambda x, y: x is y)  # different audits had one hash
    return first.letter < second.letter


class Turn(NamedTuple):
    """One row of a conversation, and its fault if it has one."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """What happens to a row, or an inserted turn. ``place`` counts from 1; ``new_role`` is null for deleted rows."""

    conversation: object
    place: int
    turn: int | None
    role: str | None
    text: str
    fault: str | None
    edit: str
    new_role: str | None


class Repair:
    """The search through one conversation. ``read`` takes its rows in order; both methods give edits once decided."""

    def __init__(self, conversation: object):
        self.conversation, self.place, self.stand = conversation, 0, START
        self.seen: set[bytes] = set()
        self.held: list[Turn] = []
        self.known: dict[tuple[int, str], Node] = {}
        self.root = Node()
        self.best = {START: (0, self.root)}
        self.insert()

    def child(self, parent: Node, letter: str) -> Node:
        """The one node for an audit, whatever places the ways with this audit have come through."""
        key = (id(parent), letter)
        if key not in self.known:
            self.known[key] = Node(letter, parent)
        return self.known[key]

    def offer(self, best: dict, stand: int, cost: int, parent: Node, letter: str) -> None:
        """Take a way to a place if it is better than the best one so far."""
        old = best.get(stand)
        if old is None or cost < old[0]:
            best[stand] = (cost, self.child(parent, letter))
        elif cost == old[0]:
            node = self.child(parent, letter)
            if node is not old[1] and precedes(node, old[1]):
                best[stand] = (cost, node)

    def insert(self) -> None:
        """Add the ways that insert turns here, and drop those that can never be the best."""
        best = self.best
        for stand in (START, SYSTEM, ASSISTANT):
            if stand in best:
                self.offer(best, USER, best[stand][0] + COSTS["I"], best[stand][1], "I")
        self.offer(best, ASSISTANT, best[USER][0] + COSTS["I"], best[USER][1], "I")
        # After an assistant's turn everything can follow that can follow a system turn or the start, but for
        # a system turn, which can be deleted.
        least = best[ASSISTANT][0]
        for stand, spare in ((START, COSTS["D"]), (SYSTEM, 0)):
            if stand in best and best[stand][0] > least + spare:
                del best[stand]

    def fault(self, role: str, text: str) -> str | None:
        key = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        again = key in self.seen
        self.seen.add(key)
        words = text.strip(_SPACE)
        return "blank" if not words else "duplicate" if again else None if words[-1] in ".!?" else "truncated"

    def read(self, turn: int | None, role: str, text: str) -> Iterator[Edit]:
        fault = self.fault(role, text)
        self.held.append(Turn(turn, role, text, fault))
        before, self.best = self.best, {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for stand, (cost, node) in before.items():
            self.offer(self.best, stand, cost + COSTS["D"], node, "D")
            if fault in ("blank", "duplicate"):
                continue
            if role[:1] == "s" and stand == START:
                self.offer(self.best, SYSTEM, cost + extra, node, "K")
            after, initial = (ASSISTANT, "a") if stand == USER else (USER, "u")
            letter = "K" if role[:1] == initial else "R"
            self.offer(self.best, after, cost + extra + COSTS[letter], node, letter)
        self.insert()
        if len(self.held) % HELD == 0:
            yield from self.settle()

    def settle(self) -> Iterator[Edit]:
        """Hand on what all remaining ways have in common, and forget it."""
        ends = [node for _, node in self.best.values()]
        common = ends[0]
        for other in ends[1:]:
            common, other = lifted(common, other.depth), lifted(other, common.depth)
            if common is not other:
                common = parting(common, other, lambda x, y: x is y)[0].ups[0]
        tails = {stand: (cost, self.letters(node, common)) for stand, (cost, node) in self.best.items()}
        yield from self.apply(self.letters(common, self.root))
        self.root, self.known, self.best = Node(), {}, {}
        for stand, (cost, letters) in tails.items():
            node = self.root
            for letter in letters:
                node = self.child(node, letter)
            self.best[stand] = (cost, node)

    @staticmethod
    def letters(node: Node, until: Node) -> list[str]:
        found = []
        while node is not until:
            found.append(node.letter)
            node = node.ups[0]
        return found[::-1]

    def apply(self, letters: list[str]) -> Iterator[Edit]:
        """The edits for an audit. It fixes the new roles, as only one role can follow at each place."""
        used = 0
        for letter in letters:
            self.place += 1
            row = Turn(None, None, "", None)
            if letter != "I":
                row = self.held[used]
                used += 1
            role = None
            if letter == "K":
                role = row.role
            elif letter != "D":
                role = "assistant" if self.stand == USER else "user"
            if role is not None:
                self.stand = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            yield Edit(self.conversation, self.place, *row, EDITS[letter], role)
        del self.held[:used]

    def end(self) -> Iterator[Edit]:
        whole = [self.best[stand] for stand in (START, ASSISTANT) if stand in self.best]
        cost, node = whole[0]
        for other_cost, other in whole[1:]:
            if other_cost < cost or (other_cost == cost and precedes(other, node)):
                cost, node = other_cost, other
        yield from self.apply(self.letters(node, self.root))


def repair_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Repair every conversation. Returns one row per edit, those of a conversation together and in order:

    the conversation's id, ``place`` (from 1), ``turn``, ``role``, ``text`` and ``fault`` of the row (blank; duplicate: role and
    text came before; truncated: it ends without a mark), ``edit`` (keep, rerole, delete, insert) and ``new_role``. Blank
    and duplicate rows are always deleted.

    Rows are read by turn, missing turns first; rows of one turn by role and text. Null roles and texts count as empty;
    a row whose role has another initial than s, u or a can't be kept as it is. Rows without an id are one conversation.
    An empty table gives no rows; other columns are ignored. A conversation is read by one task, row by row: what that
    holds in memory are a digest for each row and the rows not yet decided, not the conversation.
    """
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    names = ["conversation", "place", "turn", "role", "text", "fault", "edit", "new_role"]
    schema = f"conversation {kinds[id_col]}, place long, turn {kinds[turn_col]}, role string, text string, fault string, edit string, new_role string"
    slim = rows.select(
        F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    ordered = slim.repartition("conversation").sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[Edit]:
        repair = None
        for batch in batches:
            for conversation, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or repair.conversation != conversation:
                    if repair is not None:
                        yield from repair.end()
                    repair = Repair(conversation)
                yield from repair.read(turn, role, text)
        if repair is not None:
            yield from repair.end()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for edit in repaired(batches):
            made.append(edit)
            size += 100 + len(edit.text)
            if size > 1 << 22:
                yield as_batch(made)
                made, size = [], 0
        if made:
            yield as_batch(made)

    def as_batch(made: list[Edit]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*made), types)], names)

    types = _arrow_types(schema)
    return ordered.mapInArrow(run, schema)


def _arrow_types(schema: str) -> list[pa.DataType]:
    return [to_arrow_type(field.dataType) for field in StructType.fromDDL(schema)]


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from what ``repair_conversations`` returns:

    ``gaps`` (turn numbers missing between the first and the last), rows that are ``blank``, ``duplicate`` and ``truncated``,
    ``illegal`` (neighbouring rows whose roles can't follow each other), ``cost`` of the repair, ``audit``, and
    ``repaired_sha256`` of the repaired conversation as lines ``role:text``.
    """
    kind = edits.schema["conversation"].dataType.simpleString()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conversation {kind}, {', '.join(f'{name} long' for name in numbers)}, audit string, repaired_sha256 string"
    types = _arrow_types(schema)
    names = ["conversation", *numbers, "audit", "repaired_sha256"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, report = [], None
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                edit = Edit(*values)
                if edit.place == 1:
                    if report is not None:
                        done.append(report.row())
                    report = Report(edit.conversation)
                report.add(edit)
            if len(done) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                done = []
        if report is not None:
            done.append(report.row())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    return edits.mapInArrow(summarize, schema)


class Report:
    """What ``summarize_repairs`` counts while it reads the edits of one conversation."""

    def __init__(self, conversation: object):
        self.conversation = conversation
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns = self.illegal = self.cost = 0
        self.first = self.last = self.role = None
        self.audit = bytearray()
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, edit: Edit) -> None:
        letter = edit.edit[0].upper()
        self.audit += letter.encode()
        self.cost += COSTS[letter]
        if letter != "I":
            if edit.turn is not None:
                self.turns += edit.turn != self.last
                self.first, self.last = edit.turn if self.first is None else self.first, edit.turn
            if self.role is not None:
                self.illegal += self.role[:1] + edit.role[:1] not in ("su", "ua", "au")
            self.role = edit.role
            if edit.fault:
                self.faults[edit.fault] += 1
                self.cost += TRUNCATED_COST if edit.fault == "truncated" and letter != "D" else 0
        if edit.new_role is not None:
            self.digest.update(f"{chr(10) if self.lines else ''}{edit.new_role}:{edit.text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())

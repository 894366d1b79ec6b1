"""Repair of damaged conversations by aligning their turns to the roles they should have.

A sound conversation may open with a system turn and then alternates user and assistant, ending with
the assistant.  Each damaged one is aligned, in the way of Wagner and Fischer, to that role string at
every length that can still beat the cheapest repair found so far; the same bound keeps Ukkonen's band
around the diagonal narrow.  Of equally cheap repairs, the one with the smallest audit is taken.

Spark finds each turn's fault; only one short code per turn goes to the alignment.  A long
conversation is aligned in runs of turns.  For each state of the role string only the best repair so
far goes from run to run, so a task never holds more than one conversation's audit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.session import ship_package

#: Cost of changing a role, of inserting an empty turn, of deleting one, and of keeping a truncated text.
REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
#: Turns aligned at once.
RUN = 16

Repair = tuple[int, str]


def _align(turns: tuple[str, ...], roles: str, most: int) -> Repair | None:
    """The cheapest edits from ``turns`` to ``roles``, if they cost at most ``most``.

    A turn is its role's initial and its fault: ``x`` must go, ``t`` is truncated, ``.`` has none.
    ``left[i][j]`` is the cost of aligning all turns from i on to all roles from j on.
    """
    n, m = len(turns), len(roles)
    far = most + 1
    band = most // min(INSERT, DELETE)
    left = [[far] * (m + 1) for _ in range(n + 1)]
    left[n][m] = 0
    for i in range(n, -1, -1):
        # Each step off the diagonal costs an insertion or a deletion.
        for j in range(min(m, i + band), max(0, i - band) - 1, -1):
            best = left[i][j]
            if i < n:
                best = min(best, left[i + 1][j] + DELETE)
            if j < m and roles[j] != "s":
                best = min(best, left[i][j + 1] + INSERT)
            if i < n and j < m:
                best = min(best, left[i + 1][j + 1] + _reuse(turns[i], roles[j])[0])
            left[i][j] = best
    if left[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        if i < n and left[i][j] == left[i + 1][j] + DELETE:
            edit, i = "D", i + 1
        elif j < m and roles[j] != "s" and left[i][j] == left[i][j + 1] + INSERT:
            edit, j = "I", j + 1
        else:
            edit, i, j = _reuse(turns[i], roles[j])[1], i + 1, j + 1
        audit.append(edit)
    return left[0][0], "".join(audit)


def _reuse(turn: str, role: str) -> tuple[int, str]:
    """Cost and edit that make ``turn`` the one of ``role``; system turns cannot be made."""
    if turn[1] == "x" or (role == "s" and turn[0] != "s"):
        return 1 << 40, ""
    extra = TRUNCATED if turn[1] == "t" else 0
    return (extra, "K") if turn[0] == role else (extra + REROLE, "R")


def _role_strings(state: str, length: int) -> list[str]:
    """All role strings of this length that may follow ``state``, the last role so far."""
    first = "a" if state == "u" else "u"
    plain = "".join("ua"[(i + (first == "a")) % 2] for i in range(length))
    return [plain] if state or not length else [plain, "s" + plain[: length - 1]]


@lru_cache(maxsize=50_000)
def _repairs(turns: tuple[str, ...], state: str) -> dict[str, Repair]:
    """For each role that a repair of these turns can end with, the cheapest repair after ``state``."""
    best: dict[str, Repair] = {}
    n = len(turns)
    # Lengths by their distance from the present one, so that the bounds fall early.
    for apart in range(n + 4):
        for length in {n - apart, n + apart}:
            if length < 0:
                continue
            for roles in _role_strings(state, length):
                end = roles[-1:] or state
                most = best[end][0] if end in best else DELETE * n + INSERT * length
                if apart * (INSERT if length > n else DELETE) > most:
                    continue
                found = _align(turns, roles, most)
                if found:
                    best[end] = min(best.get(end, found), found)
    return best


class _Conversation:
    """What is known of a conversation's turns so far, with the best repair for each role it can end with."""

    def __init__(self) -> None:
        self.best: dict[str, tuple[int, list[str]]] = {"": (0, [])}
        self.held: list[str] = []
        self.faults = {"b": 0, "d": 0, "t": 0, ".": 0}
        self.illegal, self.missing = 0, 0
        self.role = self.turn = None

    def add(self, turn: int | None, code: str) -> None:
        role, fault = code
        if self.role is not None and self.role + role not in ("su", "ua", "au"):
            self.illegal += 1
        if self.turn is not None and turn != self.turn:
            self.missing += turn - self.turn - 1
        self.role, self.turn = role, turn
        self.faults[fault] += 1
        self.held.append(role + "x" if fault in "bd" else code)
        if len(self.held) == RUN:
            self._advance()

    def _advance(self) -> None:
        ways: dict[str, list[tuple[int, list[str]]]] = {}
        for state, (cost, audits) in self.best.items():
            for end, (more, audit) in _repairs(tuple(self.held), state).items():
                ways.setdefault(end, []).append((cost + more, [*audits, audit]))
        self.held = []
        for end, found in ways.items():
            least = min(cost for cost, _ in found)
            cheapest = [way for way in found if way[0] == least]
            ways[end] = cheapest if len(cheapest) == 1 else [min(cheapest, key=lambda way: "".join(way[1]))]
        self.best = {end: found[0] for end, found in ways.items()}

    def result(self) -> tuple:
        """The figures of the whole conversation and the cheapest repair that ends soundly."""
        if self.held:
            self._advance()
        cost, audit = min((cost, "".join(audits)) for end, (cost, audits) in self.best.items() if end in ("", "a"))
        return self.missing, self.faults["b"], self.faults["d"], self.faults["t"], self.illegal, cost, audit


def _keyed(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns under fixed names, with a digest of role and text that also settles ties in their order."""
    text = lambda column: F.coalesce(F.col(f"`{column}`"), F.lit(""))
    named = turns.select(
        F.col(f"`{conv_col}`").alias("conv_id"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
        text(role_col).alias("role"), text(text_col).alias("text"),
    )
    return named.withColumn("digest", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def audit_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of each conversation.

    Turns are read in the order of their numbers, null ones first; equal numbers are ordered by a
    digest of role and text.  A turn's first fault counts: it is blank (no text, or white space only),
    repeats role and text of an earlier turn, or is truncated (ends without ``.``, ``!`` or ``?``).
    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles cannot follow each
    other.  ``audit`` has one letter an edit: K keep, R change the role, D delete, I insert an empty
    turn.  Null role or text counts as empty; rows with a null id are one conversation; an empty table
    gives no rows.
    """
    ship_package(turns.sparkSession)
    rows = _keyed(turns, conv_col, turn_col, role_col, text_col)
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = rows.select("conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    fault = F.when(F.col("last") == "", "b").when(F.col("again"), "d").when(F.col("last").isin(".", "!", "?"), ".").otherwise("t")
    # A role that starts with any other letter, or with none, fits no place.
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    codes = rows.withColumn("again", again).select("conv_id", "turn", "digest", "again", F.concat(initial, fault).alias("code"))
    kind = codes.schema["conv_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        done, current, kinds = [], None, []
        for batch in batches:
            kinds = [batch["conv_id"].type, *[pa.int64()] * 6, pa.string()]
            for conv_id, turn, code in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "code"))):
                if current is None or conv_id != current[0]:
                    if current is not None:
                        done.append((current[0], *current[1].result()))
                    current = conv_id, _Conversation()
                current[1].add(turn, code)
            if done:
                yield _batch(done, kinds, names)
                done = []
        if current is not None:
            yield _batch([(current[0], *current[1].result())], kinds, names)

    # Copies of a turn lie side by side, the first one without that fault.
    ordered = codes.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest", "again")
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return ordered.select("conv_id", "turn", "code").mapInArrow(align, f"conv_id {kind}, {columns}")


def repaired_turns(
    turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv_id, place, role, text`` of every turn after the edits in ``audits``; ``place`` counts from 0.

    ``audits`` is what ``audit_conversations`` found for the same turns.  Turns stream past their
    conversation's audit one by one, so their number does not matter.
    """
    ship_package(turns.sparkSession)
    rows = _keyed(turns, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", "audit")
    rows = rows.unionByName(heads, allowMissingColumns=True)
    kind = rows.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state, conv_id = "", 0, 0, "", None

        def inserted() -> Iterator[tuple]:
            nonlocal at, place, state
            while audit[at : at + 1] == "I":
                role = "assistant" if state == "u" else "user"
                yield conv_id, place, role, ""
                at, place, state = at + 1, place + 1, role[0]

        for batch in batches:
            done = []
            for conv, head, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "audit", "role", "text"))):
                if head is not None:
                    audit, at, place, state, conv_id = head, 0, 0, "", conv
                    done.extend(inserted())
                    continue
                act, at = audit[at], at + 1
                if act != "D":
                    if act == "R":
                        role = "assistant" if state == "u" else "user"
                    done.append((conv, place, role, text))
                    place, state = place + 1, role[0]
                done.extend(inserted())
            if done:
                kinds = [batch["conv_id"].type, pa.int64(), pa.string(), pa.string()]
                yield _batch(done, kinds, ["conv_id", "place", "role", "text"])

    order = ["conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "digest"]
    ordered = rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")
    return ordered.mapInArrow(edit, f"conv_id {kind}, place long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, from ``conv_id, place, role, text``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if current is not None and conv_id == current[0]:
                    current[1].update(b"\n" + line)
                    continue
                if current is not None:
                    done.append((current[0], current[1].hexdigest()))
                current = conv_id, sha256(line)
            kinds = [batch["conv_id"].type, pa.string()]
            if done:
                yield _batch(done, kinds, ["conv_id", "sha256"])
        if current is not None:
            yield _batch([(current[0], current[1].hexdigest())], kinds, ["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return ordered.mapInArrow(digest, f"conv_id {kind}, sha256 string")

"""Repair conversations whose turns are lost, repeated or out of order.

A repaired conversation has an optional system turn and then user and assistant
turns by turns.  Turns are kept, given another role or deleted, and empty ones
inserted, at the least total cost (Viterbi's algorithm).  Where several repairs
cost the same, the one whose edits spell the first word in the alphabet wins.

Conversations may be longer than a task can take, so they are cut into chunks
that are solved at the same time.  A chunk does not know what the rest after it
costs and starts from a guess.  Costs that differ only by a constant lead to the
same edits, and after a few turns nearly any guess differs from the truth only
so.  Chunks for which that is not the case run again with what is known then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import saved

KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1
COSTS = {"K": KEEP_COST, "R": ROLE_COST, "D": DELETE_COST, "I": INSERT_COST}
FAULTS = ("", "blank", "duplicate", "truncated")

# What the repaired turns so far end with: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = (USER, USER, ASSISTANT, USER)  # the role of a turn inserted or renamed there
FOREVER = 1 << 40  # the cost of what is not allowed

# Costs of the rest after the last turn: a user turn needs an answer, a system
# turn needs both.
LAST = (0, 2 * INSERT_COST, INSERT_COST, 0)

Costs = tuple[int, int, int, int]


def _relative(costs: list[int]) -> tuple[Costs, int]:
    """Costs less their minimum, and the minimum."""
    low = min(costs)
    return tuple(x - low for x in costs), low


class Solver:
    """Costs and edits of single turns, remembered: relative costs take only
    few values.

    A turn is a number: its role (as in ROLES, 0 for any other) plus four times
    the number of its fault.
    """

    def __init__(self) -> None:
        self.known: dict[tuple[Costs, int], tuple[Costs, int, tuple[tuple[str, int], ...]]] = {}

    def step(self, after: Costs, turn: int) -> tuple[Costs, int, tuple[tuple[str, int], ...]]:
        """Costs before a turn from those after it (relative, and the constant),
        and for each state the edits up to this turn and the state after it."""
        if (after, turn) not in self.known:
            self.known[after, turn] = self._step(after, turn)
        return self.known[after, turn]

    def _step(self, after: Costs, turn: int) -> tuple[Costs, int, tuple[tuple[str, int], ...]]:
        role, fault = turn % 4, FAULTS[turn // 4]
        extra = TRUNCATED_COST if fault == "truncated" else 0
        choices: list[list[tuple[int, str, int]]] = []
        for state in range(4):
            found = [(DELETE_COST + after[state], "D", state)]
            if fault not in ("blank", "duplicate"):
                found.append((ROLE_COST + extra + after[NEXT[state]], "R", NEXT[state]))
                if role and (role == NEXT[state] or (role == SYSTEM and state == START)):
                    found.append((KEEP_COST + extra + after[role], "K", role))
            choices.append(found)
        costs = [min(x)[0] for x in choices]
        for _ in range(3):  # insertions lead through three states at most
            costs = [min(cost, INSERT_COST + costs[NEXT[state]]) for state, cost in enumerate(costs)]
        moves = []
        for state in range(4):
            edits, at = "", state
            while True:
                best = [(letter, to) for cost, letter, to in choices[at] if cost == costs[at]]
                if costs[at] == INSERT_COST + costs[NEXT[at]]:
                    best.append(("I", NEXT[at]))
                letter, at = min(best)
                edits += letter
                if letter != "I":
                    break
            moves.append((edits, at))
        return *_relative(costs), tuple(moves)

    def costs_before(self, turns: bytes, after: Costs) -> Costs:
        """Relative costs before the first of some turns."""
        for turn in reversed(turns):
            after = self.step(after, turn)[0]
        return after

    def corrected(self, turns: bytes, guess: Costs, after: Costs, before: Costs) -> Costs:
        """Relative costs before some turns for which ``guess`` led to
        ``before``: runs only until the guess makes no difference."""
        for turn in reversed(turns):
            if guess == after:
                return before
            guess, after = self.step(guess, turn)[0], self.step(after, turn)[0]
        return after

    def trace(self, turns: bytes, after: Costs, states: tuple[int, ...]) -> list[tuple[list[str], int]]:
        """For each state before some turns: the edits up to every turn, and the
        state after the last one."""
        moves = []
        for turn in reversed(turns):
            after, _, move = self.step(after, turn)
            moves.append(move)
        moves.reverse()
        out = []
        for state in states:
            edits = []
            for move in moves:
                letters, state = move[state]
                edits.append(letters)
            out.append((edits, state))
        return out


# White space, as regular expressions write it inside a set.
_WHITE = r"\x20\x09-\x0D"

_CHUNK = "conversation {id}, chunk long, turns binary, digests binary"
_SOLVED = _CHUNK + ", passive boolean, guess array<long>, before array<long>"
_EDITS = "conversation {id}, chunk long, step long, edit string, fault string, old_role string, role string, digest binary"


def _digest() -> Column:
    """Tells the turns of a conversation apart by role and text."""
    return F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))


def _chunks(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """The turns of every conversation in order, in chunks of one number and
    one digest a turn.  Ids, numbers and digests are shuffled, not the texts.

    Turns are dealt by ranges of conversation and order, so a long conversation
    lies in several tasks.  Equal turns are dealt by where they were read.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    end = F.regexp_extract("text", rf"([^{_WHITE}])[{_WHITE}]*\z", 1)
    fault = F.when(end == "", FAULTS.index("blank")).when(~end.rlike("[.!?]"), FAULTS.index("truncated")).otherwise(0)
    order = ["conversation", F.asc_nulls_first("turn"), "role", "head", "digest", "origin"]
    marked = turns.select(
        "conversation",
        "turn",
        "role",
        F.substring("text", 1, 40).alias("head"),
        _digest().alias("digest"),
        (role + 4 * fault).cast("int").alias("code"),
        F.monotonically_increasing_id().alias("origin"),
    )
    count = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        codes, digests, seen, current = bytearray(), [], set(), None
        done: list[tuple] = []

        def close() -> None:
            nonlocal number
            if codes:
                done.append((current, number, bytes(codes), b"".join(digests)))
                number += 1
                codes.clear()
                digests.clear()
                seen.clear()

        for batch in batches:
            for conversation, digest, code in zip(*(batch[x].to_pylist() for x in ("conversation", "digest", "code"))):
                if conversation != current or len(codes) >= chunk_turns:
                    close()
                    current = conversation
                codes.append(_repeated(code) if digest in seen else code)
                digests.append(digest)
                seen.add(digest)
            yield _rows(done, id_type, "conversation", "chunk", "turns", "digests")
            done = []
        close()
        yield _rows(done, id_type, "conversation", "chunk", "turns", "digests")

    id_type = _arrow_type(turns)
    ordered = marked.repartitionByRange(count, *order).sortWithinPartitions(*order).select("conversation", "digest", "code")
    return ordered.mapInArrow(cut, _CHUNK.format(id=_id_type(turns)))


def _repeated(code: int) -> int:
    """The number of a turn that occurs earlier; a blank one stays blank."""
    return code if code // 4 == FAULTS.index("blank") else code % 4 + 4 * FAULTS.index("duplicate")


def _id_type(turns: DataFrame) -> str:
    return turns.schema["conversation"].dataType.simpleString()


def _arrow_type(turns: DataFrame) -> pa.DataType:
    return turns.select("conversation").limit(0).toArrow().schema.field(0).type


def _rows(rows: list[tuple], id_type: pa.DataType, *names: str) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    types = {"conversation": id_type, "turns": pa.binary(), "digests": pa.binary(), "digest": pa.binary(), "passive": pa.bool_()}
    types |= {x: pa.list_(pa.int64()) for x in ("guess", "before", "ends")} | {x: pa.string() for x in ("edit", "fault", "old_role", "role")}
    return pa.RecordBatch.from_arrays([pa.array(x, types.get(n, pa.int64())) for n, x in zip(names, columns)], list(names))


def _repeats_of_earlier_chunks(chunks: DataFrame, id_type: pa.DataType) -> DataFrame:
    """(chunk, repeats): the turns that an earlier chunk of the conversation
    has too.  A chunk sends each text once."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                rows = [
                    (x["conversation"], x["chunk"], at, x["digests"][16 * at : 16 * at + 16])
                    for at, code in enumerate(x["turns"])
                    if FAULTS[code // 4] not in ("blank", "duplicate")
                ]
                yield _rows(rows, id_type, "conversation", "chunk", "at", "digest")

    whole = Window.partitionBy("conversation")
    cut = chunks.withColumn("first", F.min("chunk").over(whole)).withColumn("last", F.max("chunk").over(whole)).where("first < last")
    turns = cut.select(*chunks.columns).mapInArrow(unpack, f"conversation {_id_type(chunks)}, chunk long, at long, digest binary")
    first = F.min("chunk").over(Window.partitionBy("conversation", "digest"))
    return turns.withColumn("first", first).where("chunk > first").groupBy("chunk").agg(F.collect_list("at").alias("repeats"))


def _solved(chunks: DataFrame) -> DataFrame:
    """Every chunk with the relative costs after it, the state before it and
    whether it is the last of its conversation."""
    id_type, schema = _arrow_type(chunks), _SOLVED.format(id=_id_type(chunks))
    names = ("conversation", "chunk", "turns", "digests", "passive", "guess", "before")

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = Solver()
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                codes = bytearray(x["turns"])
                for at in x["repeats"] or ():
                    codes[at] = _repeated(codes[at])
                passive = all(FAULTS[code // 4] in ("blank", "duplicate") for code in codes)
                rows.append((x["conversation"], x["chunk"], bytes(codes), x["digests"], passive, LAST, solver.costs_before(codes, LAST)))
            yield _rows(rows, id_type, *names)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = Solver()
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                before = solver.corrected(x["turns"], tuple(x["guess"]), tuple(x["after"]), tuple(x["before"]))
                rows.append((x["conversation"], x["chunk"], x["turns"], x["digests"], x["passive"], x["after"], before))
            yield _rows(rows, id_type, *names)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = Solver()
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                found = [] if x["last"] else [end for _, end in solver.trace(x["turns"], tuple(x["after"]), (0, 1, 2, 3))]
                rows.append((x["conversation"], x["chunk"], x["turns"], x["digests"], x["after"], found))
            yield _rows(rows, id_type, "conversation", "chunk", "turns", "digests", "guess", "ends")

    repeats = _repeats_of_earlier_chunks(chunks, id_type)
    solved = saved(chunks.join(repeats, "chunk", "left").mapInArrow(guess, schema), "chunk-costs")
    later = Window.partitionBy("conversation").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conversation").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        # A chunk of which every turn has to go leaves relative costs as they are.
        next_costs = F.last(F.when(~F.col("passive"), F.col("before")), ignorenulls=True).over(later)
        last = F.array(*[F.lit(x).cast("long") for x in LAST])
        linked = solved.withColumn("after", F.coalesce(next_costs, last)).withColumn("last", F.count("*").over(later) == 0)
        if linked.where("after <> guess and not passive").isEmpty():
            break
        solved = saved(linked.mapInArrow(correct, schema), "chunk-costs")
    traced = linked.mapInArrow(ends, _CHUNK.format(id=_id_type(chunks)) + ", guess array<long>, ends array<long>")
    state = F.aggregate(F.collect_list("ends").over(earlier), F.lit(START).cast("long"), lambda at, to: F.get(to, at.cast("int")))
    return traced.withColumnRenamed("guess", "after").withColumn("state", state).withColumn("last", F.size("ends") == 0)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", chunk_turns: int = 100_000) -> DataFrame:
    """One row per edit of the cheapest repair of every conversation.

    ``chunk`` and ``step`` give the edits' order.  ``edit`` is K (keep), R
    (rename the role), D (delete) or I (insert an empty turn); ``fault`` is the
    turn's first fault: ``blank``, ``duplicate`` (role and text occur earlier in
    the conversation) or ``truncated`` (no closing ``.``, ``!`` or ``?``), else
    empty.  ``role`` and ``text`` are those of the repaired turn, null for a
    deleted one; ``old_role`` is system, user or assistant, by the initial of
    the role before, or empty.

    Null roles and texts are one space.  Turns are taken by number, nulls first,
    and those with the same number by role and text.  A null id is a
    conversation like any other.  An empty table gives an empty result.
    """
    space = F.lit(" ")
    turns = turns.select(
        F.col(id_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), space).alias("role"),
        F.coalesce(F.col(text_col), space).alias("text"),
    )
    chunks = saved(_chunks(turns, chunk_turns), "chunks")
    id_type = _arrow_type(turns)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver, names = Solver(), ("conversation", "chunk", "step", "edit", "fault", "old_role", "role", "digest")
        for batch in batches:
            rows: list[tuple] = []
            for x in batch.to_pylist():
                ((edits, state),) = solver.trace(x["turns"], tuple(x["after"]), (x["state"],))
                if x["last"]:
                    edits.append("I" * (LAST[state] // INSERT_COST))
                at, step = x["state"], 0
                for i, letters in enumerate(edits):
                    for letter in letters:
                        code = x["turns"][i] if letter != "I" else 0
                        role = None
                        if letter in "RI":
                            at = NEXT[at]
                            role = ROLES[at]
                        elif letter == "K":
                            at = code % 4
                        digest = x["digests"][16 * i : 16 * i + 16] if letter in "KR" else None
                        rows.append((x["conversation"], x["chunk"], step, letter, FAULTS[code // 4], ROLES[code % 4], role, digest))
                        step += 1
                if len(rows) > 10_000:
                    yield _rows(rows, id_type, *names)
                    rows = []
            yield _rows(rows, id_type, *names)

    edits = saved(_solved(chunks).mapInArrow(apply, _EDITS.format(id=_id_type(turns))), "edits")
    # A turn that stays is the only one of its conversation with its role and
    # text, so these find it again.
    texts = turns.select(F.col("conversation").alias("own"), _digest().alias("own_digest"), F.col("role").alias("own_role"), "text")
    texts = texts.dropDuplicates(["own", "own_digest"])
    kept = edits.where("digest is not null").join(texts, F.col("conversation").eqNullSafe(F.col("own")) & (F.col("digest") == F.col("own_digest")))
    columns = [F.col("conversation").alias(id_col), "chunk", "step", "edit", "fault", "old_role"]
    kept = kept.select(*columns, F.coalesce("role", "own_role").alias("role"), "text")
    return kept.unionByName(edits.where("digest is null").select(*columns, "role", F.when(F.col("edit") == "I", F.lit("")).alias("text")))


def repair_report(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of a repair: the number of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours (before the
    repair, other than system-user, user-assistant and assistant-user), the
    repair's ``cost``, its edits as ``audit`` and ``repaired_sha256``, the hash of
    the lines ``role:text``.

    A hash needs its lines one after the other, so the texts of one conversation
    pass through one task, which keeps no more than the edits' letters.
    """
    counted = FAULTS[1:]
    names = [*counted, "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: _Report | None = None
        for batch in batches:
            done = []
            for x in batch.to_pylist():
                if own is None or x["id"] != own.id:
                    if own:
                        done.append(own.row())
                    own = _Report(x["id"])
                own.add(x)
            yield pa.RecordBatch.from_pylist(done, schema)
        if own:
            yield pa.RecordBatch.from_pylist([own.row()], schema)

    rows = repaired.withColumnRenamed(id_col, "id")
    arrow_id = rows.select("id").limit(0).toArrow().schema.field(0).type
    schema = pa.schema([("id", arrow_id), *[(x, pa.int64()) for x in names[:5]], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    spark_id = rows.schema["id"].dataType.simpleString()
    out = f"id {spark_id}, " + ", ".join(f"{x} long" for x in names[:5]) + ", audit string, repaired_sha256 string"
    ordered = rows.repartition("id").sortWithinPartitions("id", "chunk", "step")
    return ordered.mapInArrow(run, out).withColumnRenamed("id", id_col)


class _Report:
    """What is known of one conversation so far."""

    def __init__(self, own_id: object):
        self.id = own_id
        self.counts = dict.fromkeys([*FAULTS, "illegal", "cost"], 0)
        self.audit, self.hash = bytearray(), hashlib.sha256()
        self.before: str | None = None
        self.started = False

    def add(self, x: dict) -> None:
        self.audit += x["edit"].encode()
        self.counts["cost"] += COSTS[x["edit"]]
        if x["edit"] != "I":
            self.counts[x["fault"]] += 1
            if self.before is not None:
                self.counts["illegal"] += self.before[:1] + x["old_role"][:1] not in ("su", "ua", "au")
            self.before = x["old_role"]
            if x["edit"] != "D" and x["fault"] == "truncated":
                self.counts["cost"] += TRUNCATED_COST
        if x["edit"] != "D":
            line = f"{x['role']}:{x['text']}"
            self.hash.update((("\n" if self.started else "") + line).encode())
            self.started = True

    def row(self) -> dict:
        counts = {k: v for k, v in self.counts.items() if k}
        return {"id": self.id, **counts, "audit": self.audit.decode(), "repaired_sha256": self.hash.hexdigest()}

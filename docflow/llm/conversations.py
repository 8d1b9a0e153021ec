"""Repairs the structure of conversations with the cheapest edits, found by integer weights."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import join_back, save

#: Where a repaired conversation stands: nothing kept yet, after the system turn, after a user's, after an assistant's.
OPEN, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: What a missing turn adds there.
NEXT = {OPEN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Costs of the edits; a truncated turn that stays adds 1.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Edits as octal digits in the order of their letters. Zero is padding, so the shorter of two alike audits is the smaller.
DIGIT = str.maketrans("DIKR", "1234")
LETTER = str.maketrans("1234", "DIKR")
#: Turns whose edits are weighed in one go: weights have a digit for each of them.
PIECE = 256
NEVER = 1 << 60

Paths = list[tuple[int, str] | None]


def _edits(initial: str, fault: str, state: int) -> Iterator[tuple[int, int, int]]:
    """What may be done with a turn: the edit's digit, its cost and the state after it."""
    yield 1, DELETE, state
    if fault in "bd":
        return
    extra = TRUNCATED * (fault == "t")
    if initial == "s" and state == OPEN:
        yield 3, extra, SYSTEM
    elif initial == "ua"[NEXT[state] == ASSISTANT]:
        yield 3, extra, NEXT[state]
    yield 4, REROLE + extra, NEXT[state]


@lru_cache(100_000)
def paths(turns: str) -> Paths:
    """The best edits of a run of turns from each state to each: (cost, audit), or None where no edits lead there.

    ``turns`` has two characters for each turn: its role's initial and its fault. A weight is one integer. Its high digits
    are the cost; below them each edit has a digit, the first one highest. So the least integer is
    the cheapest way, and among equals the one whose audit comes first. The search runs from the last turn to the first.
    """
    width = 3 * (3 * (len(turns) // 2) + 3)
    low = (1 << width) - 1

    def before(digit: int, cost: int, weight: int) -> int:
        """The weight of one more edit before all others."""
        return ((weight >> width) + cost << width) | digit << width - 3 | (weight & low) >> 3

    def inserted(weights: list[int]) -> list[int]:
        for state in (USER, ASSISTANT, OPEN, SYSTEM):
            weights[state] = min(weights[state], before(2, INSERT, weights[NEXT[state]]))
        return weights

    found: Paths = [None] * 16
    for end in STATES:
        weights = inserted([0 if state == end else NEVER << width for state in STATES])
        for at in range(len(turns) - 2, -1, -2):
            weights = inserted([min(before(digit, cost, weights[after]) for digit, cost, after in _edits(turns[at], turns[at + 1], state))
                                for state in STATES])
        for state, weight in enumerate(weights):
            if weight >> width < NEVER:
                audit = f"{weight & low:0{width // 3}o}".rstrip("0").translate(LETTER)
                found[4 * state + end] = weight >> width, audit
    return found


def _weight(path: tuple[int, str], width: int) -> int:
    cost, audit = path
    return cost << 3 * width | int(audit.translate(DIGIT) or "0", 8) << 3 * (width - len(audit))


def join_paths(first: Paths, then: Paths) -> Paths:
    """The best edits of two runs of turns, one after the other."""
    found: Paths = [None] * 16
    for state in STATES:
        for end in STATES:
            ways = [(a[0] + b[0], a[1] + b[1]) for middle in STATES
                    if (a := first[4 * state + middle]) and (b := then[4 * middle + end])]
            if ways:
                width = max(len(audit) for _, audit in ways)
                found[4 * state + end] = min(ways, key=lambda way: _weight(way, width))
    return found


def best_edits(pieces: list[Paths]) -> tuple[int, str]:
    """Cost and audit of the cheapest way through all ``pieces``, joined two by two."""
    while len(pieces) > 1:
        pieces = [join_paths(*pieces[i:i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
    ends = [pieces[0][end] for end in (OPEN, ASSISTANT) if pieces[0][end]] if pieces else [(0, "")]
    width = max(len(audit) for _, audit in ends)
    return min(ends, key=lambda way: _weight(way, width))


def _turns(rows: DataFrame) -> DataFrame:
    """Turns with their place ``at`` in the conversation; equal turns are one row with ``copies``, their role's initial and fault."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    turns = (rows.select("conv", "at", initial.alias("initial"), fault.alias("fault"))
             .groupBy("conv", "at", "initial", "fault").agg(F.count("*").alias("copies")))
    turns = save(turns, "conversation_turns")
    said = ["conv", "a", "b"]
    keyed = turns.withColumn("a", F.col("at.a")).withColumn("b", F.col("at.b"))
    first = keyed.groupBy(*said).agg(F.min("at").alias("first"), F.count("*").alias("places")).where("places > 1").drop("places")
    return join_back(keyed, first, said, "left")


def _pieces(turns: DataFrame) -> DataFrame:
    """Runs of turns with the best edits between any two states; a long conversation is cut over many tasks."""
    again = F.when(F.col("fault") == "b", "b").otherwise("d")
    first = F.when((F.col("at") > F.col("first")) & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    marks = F.concat("initial", first, F.repeat(F.concat("initial", again), (F.col("copies") - 1).cast("int")))
    ordered = turns.select("conv", "at", marks.alias("marks")).repartitionByRange("conv", "at").sortWithinPartitions("conv", "at")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            for conv, at, marks in zip(*(batch.column(c).to_pylist() for c in ("conv", "at", "marks"))):
                run = rows[-1] if rows and rows[-1]["conv"] == conv and len(rows[-1]["marks"]) < 2 * PIECE else None
                for i in range(0, len(marks), 2 * PIECE):
                    if not run or i:
                        run = {"conv": conv, "at": at, "part": i, "marks": "", "numbers": 0, "low": at["turn"], "high": None}
                        rows.append(run)
                    run["marks"] += marks[i:i + 2 * PIECE]
                    if at["turn"] is not None and run["high"] != at["turn"]:
                        run["low"] = at["turn"] if run["low"] is None else run["low"]
                        run["numbers"], run["high"] = run["numbers"] + 1, at["turn"]
            for run in rows:
                found = [way or (None, None) for way in paths(run["marks"])]
                run["costs"], run["audits"] = map(list, zip(*found))
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv", pa.string()), ("at", batch.schema.field("at").type), ("part", pa.int64()), ("marks", pa.string()),
                ("numbers", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
                ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string()))]))

    place = turns.schema["at"].dataType.simpleString()
    return ordered.mapInArrow(weigh, f"conv string, at {place}, part long, marks string, numbers long, low long, high long, "
                                     "costs array<long>, audits array<string>")


def _report(pieces: list[dict]) -> dict:
    """Faults and best edits of a whole conversation."""
    marks = "".join(p["marks"] for p in pieces)
    roles, faults = marks[::2], marks[1::2]
    cost, audit = best_edits([[None if c is None else (c, a) for c, a in zip(p["costs"], p["audits"])] for p in pieces])
    numbered = [p for p in pieces if p["numbers"]]
    numbers = sum(p["numbers"] for p in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    return {"gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - numbers if numbered else 0,
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": max(len(roles) - 1, 0) - sum(roles.count(pair) for pair in ("su", "ua", "au")), "cost": cost, "audit": audit}


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPORT_TYPE = pa.struct([(column.split()[0], pa.string() if column.endswith("string") else pa.int64()) for column in REPORT.split(", ")])


def _key(table: DataFrame) -> Column:
    """``conv_id`` as a text that is never null and sorts apart from all others if the id is."""
    return F.coalesce(F.concat(F.lit("="), table["conv_id"].cast("string")), F.lit(""))


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the best edits to the turns of each conversation, which follow the pieces that tell them."""
    schema = pa.schema([("conv", pa.string()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string()), ("report", REPORT_TYPE)])
    out: list[dict] = []
    now, pieces, report, state, done, position = None, [], None, OPEN, 0, 0

    def add(edit: str, role: str, text: str) -> None:
        nonlocal position
        position += 1
        out.append({"conv": now, "position": position, "edit": edit, "role": role, "text": text})

    def step() -> str:
        """The edit of the next turn, after the turns to insert before it."""
        nonlocal state, done
        while (edit := report["audit"][done:done + 1]) == "I":
            state, done = NEXT[state], done + 1
            add("I", ROLE[state], "")
        done += 1
        return edit

    def settle() -> None:
        nonlocal report
        if report is None:
            report = _report(pieces)
            out.append({"conv": now, "position": 0, "report": report})

    def close() -> None:
        if now is not None:
            settle()
            step()

    for batch in batches:
        for conv, piece, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if conv != now:
                close()
                now, pieces, report, state, done, position = conv, [], None, OPEN, 0, 0
            if role is None:
                pieces += [piece] if piece else []
                continue
            settle()
            edit = step()
            if edit in "KR":
                state = SYSTEM if edit == "K" and role.startswith("s") else NEXT[state]
                add(edit, role if edit == "K" else ROLE[state], text)
        yield pa.RecordBatch.from_pylist(out, schema=schema)
        out.clear()
    close()
    yield pa.RecordBatch.from_pylist(out, schema=schema)


def _mended(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """For each conversation a row with position 0 and its report, then its repaired turns in order, all in one partition."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    at = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                  F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), role, text).alias("b"))
    rows = rows.select(_key(rows).alias("conv"), at.alias("at"), role.alias("role"), text.alias("text"))
    pieces = save(_pieces(_turns(rows)), "conversation_pieces").select("conv", "at", "part", F.struct(
        "marks", "numbers", "low", "high", "costs", "audits").alias("piece"))
    stream = rows.unionByName(pieces, allowMissingColumns=True)
    if ids is not None:
        stream = stream.unionByName(ids.select(_key(ids).alias("conv")).distinct(), allowMissingColumns=True)
    ordered = stream.repartition("conv").sortWithinPartitions("conv", F.col("role").isNotNull(), "at", "part")
    return ordered.select("conv", "piece", "role", "text").mapInArrow(
        _mend, f"conv string, position long, edit string, role string, text string, report struct<{REPORT}>")


def _named(rows: DataFrame) -> Column:
    """The conversation's id again, in its own type."""
    return F.when(F.col("conv") != "", F.substr("conv", F.lit(2))).cast(rows.schema["conv_id"].dataType).alias("conv_id")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair ``rows`` (conv_id, turn, role, text): an optional system turn, then the user's and the assistant's by turns.

    Turns are taken by ``turn``, nulls first, and under one number by role, then by a hash of the text. A null role or text
    counts as one blank, and all rows without a conv_id are one conversation. A turn is blank without a visible character,
    duplicate if its role and text came before, and truncated if its last visible character is none of ``.!?``. Blank and
    duplicate turns go. Beyond that, edits delete a turn, give it another role, or insert an empty one. The cheapest edits
    win, and among those the ones whose letters (Delete, Insert, Keep, Rerole) come first.

    Returns ``conv_id``, ``position`` (from 1), ``edit``, ``role`` and ``text`` of each turn that is left or new. A
    conversation may lose all its turns. Other columns of ``rows`` are dropped.

    The edits of a long conversation are weighed in pieces, by many tasks. Only the finished turns pass through one task,
    as a stream that remembers one letter for each turn.
    """
    mended = _mended(rows, None)
    return mended.where("position > 0").select(_named(rows), "position", "edit", "role", "text")


def conversation_report(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, edits and a checksum of each conversation that ``repair_conversations`` repairs.

    ``ids`` (conv_id) may name conversations that have no rows. Returns ``conv_id``, ``gaps`` (missing turn numbers), turns by
    their first fault (``blank``, ``duplicate``, ``truncated``), ``illegal`` (neighbours whose roles don't follow each other), the edits'
    ``cost`` and ``audit``, and ``repaired_sha256`` of all repaired turns as ``role:text`` lines.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv", pa.string()), ("report", REPORT_TYPE), ("repaired_sha256", pa.string())])
        now, done = None, []
        for batch in batches:
            for conv, position, role, text, report in zip(*(batch.column(c).to_pylist() for c in ("conv", "position", "role", "text", "report"))):
                if position == 0:
                    if now:
                        done.append(now | {"repaired_sha256": sha.hexdigest()})
                    now, sha = {"conv": conv, "report": report}, hashlib.sha256()
                else:
                    sha.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done = []
        if now:
            yield pa.RecordBatch.from_pylist([now | {"repaired_sha256": sha.hexdigest()}], schema=schema)

    mended = _mended(rows, ids)
    found = mended.mapInArrow(digest, f"conv string, report struct<{REPORT}>, repaired_sha256 string")
    return found.select(_named(rows), "report.*", "repaired_sha256")

"""Repairing conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or alternates between user and assistant, ending with the assistant; a system
turn may come first. The cheapest edits that lead there are found by deduction: an item says that the first turns can be
repaired so that the last one kept has a certain role, and each edit deduces a new item from it and the next turn.
An agenda yields items by (cost, edits); as an edit never makes either smaller, the first time an item is taken
from the agenda its derivation is the lightest (Knuth's generalisation of Dijkstra's algorithm).

Long conversations are cut into pieces, repaired in parallel for every role that may come before them. The same
deduction then joins the pieces, so no task ever looks at all turns of a conversation at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roadpulse.llm.rows import SPACE, stored

#: What edits cost: keeping a turn, giving it the role user or assistant, deleting it, inserting an empty turn.
KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 1), ("D", 2), ("I", 5)
#: Added for a turn that was cut off and stays.
CUT_OFF = 5
#: The state after a turn whose role begins with a letter, by the state before it. States: 0 nothing yet, 1 after a
#: system turn, 2 after a user's, 3 after an assistant's. A conversation may end in 0 or 3.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
MAY_END = (0, 3)
#: Turns of a piece, and pieces joined at a time.
PIECE_TURNS, PIECES_JOINED = 256, 64

#: An edge leads to a state, at a cost, with edits.
Edge = tuple[int, int, str]
Spans = dict[int, dict[int, tuple[int, str]]]


def lightest(start: int, steps: int, edges: Callable[[int, int], list[tuple[int, Edge]]], goals: int = 4) -> dict[int, tuple[int, str]]:
    """Cost and edits of the lightest derivation of each state after all ``steps``, from state ``start``.

    ``edges(at, state)`` gives what can be deduced from an item: how many steps further, and the edge. Ends when
    ``goals`` states are final.
    """
    agenda, final, found = [(0, "", 0, start)], set(), {}
    while agenda and len(found) < goals:
        cost, edits, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == steps:
            found[state] = cost, edits
        for further, (then, more, edit) in edges(at, state):
            if (at + further, then) not in final:
                heappush(agenda, (cost + more, edits + edit, at + further, then))
    return found


@lru_cache(maxsize=20_000)
def repair_piece(turns: str) -> Spans:
    """For each state before a piece and each state after it, the lightest repair.

    ``turns`` has a letter for each turn: its role's (``x`` for unknown roles), a capital if the turn was cut off, or ``-`` if it has to go.
    """

    def edges(at: int, state: int) -> list[tuple[int, Edge]]:
        wanted = NEXT[state, "a" if state == 2 else "u"]
        found = [(0, (wanted, INSERT[1], INSERT[0]))]
        if at < len(turns):
            found.append((1, (state, DELETE[1], DELETE[0])))
            if turns[at] != "-":
                extra = CUT_OFF * turns[at].isupper()
                found.append((1, (wanted, REROLE[1] + extra, REROLE[0])))
                if (then := NEXT.get((state, turns[at].lower()))) is not None:
                    found.append((1, (then, KEEP[1] + extra, KEEP[0])))
        return found

    return {start: lightest(start, len(turns), edges) for start in range(4)}


def join_pieces(pieces: list[Spans]) -> Spans:
    """The lightest repairs of successive pieces as one."""

    def join(group: list[Spans]) -> Spans:
        edges = lambda at, state: [(1, (then, *x)) for then, x in group[at][state].items()] if at < len(group) else []
        return {start: lightest(start, len(group), edges) for start in range(4)}

    while len(pieces) > 1:
        pieces = [join(pieces[i : i + PIECES_JOINED]) for i in range(0, len(pieces), PIECES_JOINED)]
    return pieces[0]


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``role`` and ``text`` of each turn (null: empty), and columns that put a conversation's turns in order.

    That is by turn, those without a number first. Turns with the same number follow by role and text; texts that begin
    alike, by digest.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    return turns.select(
        "conv_id", F.col("turn").isNotNull().alias("numbered"), F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("at"),
        role.alias("role"), F.substring(text, 1, 24).alias("opening"), F.md5(text).alias("digest"), text.alias("text"),
    )


ORDER = ["numbered", "at", "role", "opening", "digest"]


def find_faults(turns: DataFrame) -> DataFrame:
    """One row for equal turns of a conversation with the same number: how many, and whether they are blank, cut off or seen before.

    Equal turns are counted before the shuffle. The earliest of equal texts is found by an aggregate, never by gathering them.
    """
    bare = F.btrim("text", F.lit(SPACE))
    flags = {"blank": bare == "", "cut": ~F.substring(bare, -1, 1).isin(".", "!", "?")}
    alike = in_order(turns).select("conv_id", *ORDER, *[v.alias(k) for k, v in flags.items()])
    rows = alike.groupBy(*alike.columns).agg(F.count("*").alias("copies"))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("numbered", "at")).alias("first"))
    first = first.select(F.struct("conv_id", "role", "digest", "first.numbered", "first.at").alias("earliest"))
    place = F.struct("conv_id", "role", "digest", "numbered", "at")
    return rows.join(first, place == F.col("earliest"), "left").withColumn("seen", F.col("earliest").isNull()).drop("earliest")


#: Counts of a piece; also the numbers its turns have, and the letters that its first and last role begin with.
COUNTS = ("blank", "duplicate", "truncated", "illegal")
PIECE = [("part", T.LongType()), *[(c, T.LongType()) for c in (*COUNTS, "numbers", "lowest", "highest")], ("initials", T.StringType())]
SPAN = T.StructType([T.StructField("before", T.IntegerType()), T.StructField("after", T.IntegerType()), T.StructField("cost", T.LongType()), T.StructField("edits", T.StringType())])
PLAN = [*[(c, T.LongType()) for c in ("gaps", *COUNTS, "cost")], ("audit", T.StringType())]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all ``batches``, converted a thousand at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def batches_of(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of ``size``."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def map_rows(df: DataFrame, change: Callable[[Iterator[dict]], Iterator[dict]], schema: T.StructType) -> DataFrame:
    """``change`` applied to the rows of each partition in their order, a batch in memory at a time."""
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: batches_of(change(rows_of(batches)), arrow), schema)


def is_legal(before: str, after: str) -> bool:
    """Whether roles that begin with these letters may follow one another."""
    return before + after in ("su", "ua", "au")


def cut_pieces(rows: Iterator[dict]) -> Iterator[dict]:
    """Pieces of at most ``PIECE_TURNS`` turns from rows of :func:`find_faults` in order, each with all its lightest repairs."""
    part, piece, turns = 0, None, []

    def finished() -> dict:
        spans = repair_piece("".join(turns))
        return piece | {"spans": [{"before": b, "after": a, "cost": c, "edits": e} for b, found in spans.items() for a, (c, e) in found.items()]}

    for row in rows:
        initial = row["role"][:1]
        for copy in range(row["copies"]):
            if piece is None or len(turns) == PIECE_TURNS or piece["conv_id"] != row["conv_id"]:
                if piece:
                    yield finished()
                part, turns = part + 1, []
                piece = {"conv_id": row["conv_id"], "part": part, **{c: row[c] for c in ORDER}, **dict.fromkeys(COUNTS, 0), "numbers": 0, "lowest": None, "highest": None, "initials": ""}
            elif not is_legal(piece["initials"][-1:], initial):
                piece["illegal"] += 1
            if row["numbered"] and piece["highest"] != row["at"]:
                piece["numbers"] += 1
                piece["highest"] = row["at"]
                piece["lowest"] = row["at"] if piece["lowest"] is None else piece["lowest"]
            piece["initials"] = piece["initials"][:1] + (initial or " ") if turns else initial or " "
            fault = "blank" if row["blank"] else "duplicate" if row["seen"] or copy else "truncated" if row["cut"] else None
            if fault:
                piece[fault] += 1
            letter = initial if initial in ("s", "u", "a") else "x"
            turns.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    if piece:
        yield finished()


def join_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    """The plan of each conversation from its pieces in order."""
    for _, pieces in groupby(rows, key=lambda row: (row["conv_id"],)):
        plan, spans, before = dict.fromkeys((*COUNTS, "numbers"), 0), [], None
        lowest = highest = None
        for piece in pieces:
            for c in plan:
                plan[c] += piece[c]
            plan["illegal"] += before is not None and not is_legal(before, piece["initials"][0])
            before = piece["initials"][-1]
            if piece["lowest"] is not None:
                plan["numbers"] -= highest == piece["lowest"]
                lowest, highest = piece["lowest"] if lowest is None else lowest, piece["highest"]
            found: Spans = {}
            for span in piece["spans"]:
                found.setdefault(span["before"], {})[span["after"]] = span["cost"], span["edits"]
            spans.append(found)
        ends = join_pieces(spans)[0]
        cost, audit = min(ends[state] for state in MAY_END if state in ends)
        gaps = 0 if lowest is None else highest - lowest + 1 - plan["numbers"]
        yield {"conv_id": piece["conv_id"], **{c: plan[c] for c in COUNTS}, "gaps": gaps, "cost": cost, "audit": audit}


def plan_repairs(turns: DataFrame) -> DataFrame:
    """How to repair each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow one another; ``blank``, ``duplicate``
    and ``truncated`` count turns by their first fault. ``audit`` has the initials of the cheapest edits in order (the first in
    the alphabet of equally cheap ones), ``cost`` their cost.

    Null roles and texts count as empty, rows without ``conv_id`` as one conversation, and repeated rows as repeated turns. Turns
    without a number come first. An empty table gives no rows.
    """
    key = turns.schema["conv_id"]
    faults = find_faults(turns)
    placed = faults.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    order = [faults.schema[c] for c in ORDER]
    pieces = map_rows(placed, cut_pieces, T.StructType([key, *order, *[T.StructField(*x) for x in PIECE], T.StructField("spans", T.ArrayType(SPAN))]))
    whole = pieces.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "part")
    return map_rows(whole, join_conversations, T.StructType([key, *[T.StructField(*x) for x in PLAN]]))


def apply_edits(rows: Iterator[dict]) -> Iterator[dict]:
    """The repaired turns; each conversation's plan comes before its turns."""
    for _, group in groupby(rows, key=lambda row: (row["conv_id"],)):
        plan = next(group)
        edits, place, wanted = iter(plan["audit"]), 0, "user"
        for row in chain(group, [None]):
            for edit in edits:
                if edit != "D":
                    role = row["role"] if edit == "K" else wanted
                    yield {"conv_id": plan["conv_id"], "place": place, "role": role, "text": "" if edit == "I" else row["text"]}
                    place, wanted = place + 1, "assistant" if role[0] == "u" else "user"
                if edit != "I":
                    break


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of ``turns`` after the edits of ``plans`` (see :func:`plan_repairs`): ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    A conversation's turns lie in one partition in order. They stream through its task; only one batch is held at a time.
    """
    key = turns.schema["conv_id"]
    rows = plans.select("conv_id", "audit").unionByName(in_order(turns), allowMissingColumns=True)
    placed = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    kinds = [("place", T.LongType()), ("role", T.StringType()), ("text", T.StringType())]
    return map_rows(placed, apply_edits, T.StructType([key, *[T.StructField(*x) for x in kinds]]))


def hash_turns(rows: Iterator[dict]) -> Iterator[dict]:
    """The digest of each conversation's turns, fed one turn at a time."""
    for (conv_id,), group in groupby(rows, key=lambda row: (row["conv_id"],)):
        digest = hashlib.sha256()
        for row in group:
            digest.update(f"{chr(10) * (row['place'] > 0)}{row['role']}:{row['text']}".encode())
        yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}


def repair_summary(turns: DataFrame) -> DataFrame:
    """The plans of :func:`plan_repairs` and ``repaired_sha256``, the digest of each repaired conversation's ``role:text`` lines."""
    plans = stored(turns.sparkSession, plan_repairs(turns), "repair-plans")
    hashed = map_rows(repair(turns, plans), hash_turns, T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())]))
    joined = plans.join(hashed.select(F.col("conv_id").alias("hashed_id"), "repaired_sha256"), F.expr("conv_id <=> hashed_id"), "left").drop("hashed_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))

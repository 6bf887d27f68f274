"""Repair of damaged conversations: the cheapest edits that give turns a proper order, by interval parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.text import stored

# What a span of turns may lead from and to: the start, behind the system turn, behind a user's, behind an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
LEADS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Spans of up to this many turns are parsed once for all conversations.
SHORT = 16
# A character that is not white space.
SEEN = r"[^\x20\x09-\x0D]"

# The least (cost, audit) for each symbol of the grammar that can yield a span. The symbol (p, q) yields what leads from p to q.
Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans: every rule of the grammar is (p, q) -> (p, r) (r, q).

    Two audits of equal cost for one span are never the beginning of each other, so the least pair of
    (cost, audit) consists of least pairs. Any cut of a span gives the same cell.
    """
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                if (p, q) not in out or (cost + more, audit + rest) < out[p, q]:
                    out[p, q] = cost + more, audit + rest
    return out


def _inserted() -> Cell:
    """All that can be inserted in one place, nothing included."""
    none = {(p, p): (0, "") for p in range(4)}
    one = none | {(p, q): (INSERT, "I") for kind in "ua" for p, q in LEADS[kind].items()}
    return joined(one, joined(one, one))


INSERTED = _inserted()


@lru_cache(maxsize=None)
def _turn(symbol: str) -> Cell:
    """Cell of one turn, with insertions behind it: kept, given another role or deleted."""
    edits = {(p, p): (DELETE, "D") for p in range(4)}
    if symbol != "-":
        extra = TRUNCATED if symbol.isupper() else 0
        for cost, audit, kinds in ((REROLE, "R", "ua"), (0, "K", symbol.lower())):
            for kind in kinds:
                for step in LEADS.get(kind, {}).items():
                    edits[step] = min(edits.get(step, (99, "")), (cost + extra, audit))
    return joined(edits, INSERTED)


@lru_cache(maxsize=1 << 16)
def _short(turns: str) -> Cell:
    return _turn(turns) if len(turns) == 1 else joined(_short(turns[: len(turns) // 2]), _short(turns[len(turns) // 2 :]))


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Least cost, and the first audit in ASCII order that has it, for turns written as one character each.

    The characters are the initials of the roles (``x`` for others), upper case if the text is cut off, and ``-`` for
    a turn that must go. The turns left are none, or pairs of user and assistant, behind at most one system turn.
    Spans double in length from round to round, and each is combined from its two halves.
    """
    cells = [INSERTED, *(_short(turns[at : at + SHORT]) for at in range(0, len(turns), SHORT))]
    while len(cells) > 1:
        cells = [joined(*cells[at : at + 2]) if at + 1 < len(cells) else cells[at] for at in range(0, len(cells), 2)]
    return min(cells[0][end] for end in ((START, START), (START, ASSISTANT)) if end in cells[0])


def checked_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with ``place`` in the conversation, ``symbol`` for the parser, ``fault``, and whether the order of roles is ``illegal``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. NULL roles and texts count as one
    space. NULL turns come first; equal turns are ordered by role and text. The first of these faults counts: ``blank``,
    ``duplicate`` (role and text seen earlier in the conversation), ``truncated`` (no closing mark at the end).
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(SEEN), "blank")
        .when(seen, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return rows.withColumn("fault", fault).select(
        "*",
        F.row_number().over(order).alias("place"),
        F.when(F.col("fault") == "truncated", F.upper(kind)).when(F.col("fault").isNotNull(), "-").otherwise(kind).alias("symbol"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )


def conversation_audits(checked: DataFrame) -> DataFrame:
    """Faults of every conversation with the cheapest edits: K(eep), R(erole), D(elete) and I(nsert), in order.

    ``checked`` comes from :func:`checked_turns`. ``gaps`` counts the missing numbers between the first and last turn.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, audits = zip(*map(cheapest_repair, batch.column("symbols").to_pylist())) if batch.num_rows else ((), ())
            columns = [*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "cost", "audit"])

    found = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda x: x["symbol"]), "").alias("symbols"),
    )
    kind = found.schema["conv_id"].dataType.simpleString()
    return found.mapInArrow(parse, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(checked: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the edits of :func:`conversation_audits` leave: ``(conv_id, place, edit, role, text)``.

    Every conversation lies whole and in order in one partition. Inserted turns have an empty text.
    """
    # each edit of a turn, with the insertions before it and those behind the last one
    edits = audits.select("conv_id", F.posexplode(F.regexp_extract_all("audit", F.lit("(I*[KRD](?:I+$)?)"), F.lit(1))).alias("at", "edits"))
    edits = edits.select(F.col("conv_id").alias("edited"), (F.col("at") + 1).alias("at"), "edits")
    rows = checked.join(edits, F.col("conv_id").eqNullSafe(F.col("edited")) & (F.col("place") == F.col("at")))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "place", "edits", "role", "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = "user"
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["place"] == 1:
                    following = "user"
                for edit in row["edits"]:
                    if edit == "D":
                        continue
                    role = row["role"] if edit == "K" else following
                    out.append((row["conv_id"], row["place"], edit, role, "" if edit == "I" else row["text"]))
                    following = "assistant" if role[0] == "u" else "user"
            columns = zip(*out) if out else [[]] * 5
            types = [batch.schema.field("conv_id").type, pa.int32(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "edit", "role", "text"])

    kind = checked.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(apply, f"conv_id {kind}, place int, edit string, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation written as ``role:text`` lines: ``(conv_id, sha256)``.

    ``turns`` must lie as :func:`repaired_turns` leaves them. They pass one by one, so long conversations take no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, conv, kind = None, None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([h for _, h in done], pa.string())], ["conv_id", "sha256"])

        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or conv_id != conv:
                    if state:
                        done.append((conv, state.hexdigest()))
                    state, conv = hashlib.sha256(), conv_id
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield row()
        if state:
            done = [(conv, state.hexdigest())]
            yield row()

    return turns.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired turns of every conversation."""
    checked = stored(checked_turns(turns), "checked-turns")
    audits = conversation_audits(checked)
    digests = conversation_digests(repaired_turns(checked, audits)).withColumnRenamed("conv_id", "digested")
    both = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("digested")), "left").drop("digested")
    return both.withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")

"""Repair of conversations whose turns are missing, repeated, blank, cut off or out of order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.alignment import cheapest
from ledgerline.llm.exact_dedup import BLANKS

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
LEGAL = {"su", "ua", "au"}


def faults(turns: DataFrame) -> DataFrame:
    """One row per distinct (conv_id, turn, role, text), with its number of ``copies`` and its ``fault``.

    The fault is 'blank' (no text but white space), 'duplicate' (role and text stand in an
    earlier turn), 'truncated' (the text doesn't end with ``.``, ``!`` or ``?``) or NULL.
    All copies but the first are duplicates as well, unless they are blank.
    """
    space = F.lit(" ")
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                         F.coalesce("text", space).alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    place = F.struct("turn")
    first = (rows.groupBy("conv_id", "role", "text").agg(F.min(place).alias("first"), F.count("*").alias("turns"))
             .where("turns > 1").drop("turns"))
    same = [F.col("r.conv_id").eqNullSafe(F.col("f.conv_id"))] + [F.col(f"r.{c}") == F.col(f"f.{c}") for c in ("role", "text")]
    said = F.rtrim("r.text", F.lit(BLANKS))
    fault = (F.when(said == "", "blank")
             .when(F.col("f.first").isNotNull() & (F.struct("r.turn") != F.col("f.first")), "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.alias("r").join(first.alias("f"), same, "left").select("r.*", fault.alias("fault"))


class Repair:
    """Follows one conversation: first a letter for each row, then its texts, hashed as they pass."""

    def __init__(self, conv_id):
        self.conv_id, self.letters, self.initials, self.illegal = conv_id, [], "", 0
        self.audit, self.cost, self.at, self.last = None, 0, 0, ""
        self.digest = hashlib.sha256()

    def note(self, role: str, fault: str | None, copies: int) -> None:
        initial = role[:1]
        self.illegal += (self.initials + initial not in LEGAL) * bool(self.letters) + copies - 1
        self.initials = initial
        letter = initial if initial in ("s", "u", "a") else "o"
        self.letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        self.letters.append("x" * (copies - 1))

    def settle(self) -> None:
        if self.audit is None:
            self.cost, self.audit = cheapest("".join(self.letters))

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.last else ''}{role}:{text}".encode())
        self.last = role[:1]

    def _insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self._write(NEXT[self.last], "")
            self.at += 1

    def apply(self, role: str, text: str, copies: int) -> None:
        self.settle()
        for _ in range(copies):
            self._insert()
            edit = self.audit[self.at]
            self.at += 1
            if edit != "D":
                self._write(role if edit == "K" else NEXT[self.last], text)

    def close(self) -> tuple:
        self._insert()
        return self.conv_id, self.illegal, self.cost, self.audit, self.digest.hexdigest()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Bring every conversation into the order system (optional), user, assistant, user, assistant ...

    ``turns`` holds (conv_id, turn, role, text). Blank and repeated rows go; of all ways to
    keep, delete, insert and rename the others the cheapest is taken (see
    :mod:`ledgerline.llm.alignment`). Returns a row per conversation: (conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit, repaired_sha256). ``gaps`` counts the turn
    numbers missing between the first and the last, ``illegal`` the neighbouring rows whose roles can't
    follow each other, ``audit`` has a letter per edit, and the digest covers the repaired
    ``role:text`` rows, joined by newlines.

    Rows stand in the order of turn, nulls first, then role, then text. A null role or text
    counts as one space; rows with a null conv_id are one conversation. Ids of ``conversations``
    that have no turns come with zeros and an empty audit. An empty table gives no others.

    Faults are found before rows are brought together. One task then sorts and hashes a
    conversation, since its digest is sequential; it holds a letter per row, not the texts.
    """
    rows = faults(turns)
    counted = [F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
               F.sum(F.when(F.col("fault") == "duplicate", F.col("copies")).when(F.col("fault") == "blank", 0)
                     .otherwise(F.col("copies") - 1)).alias("duplicate"),
               F.count_if(F.col("fault") == "truncated").alias("truncated")]
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    stats = rows.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"), *counted)

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    twice = (rows.withColumn("place", F.row_number().over(order))
             .select("conv_id", "place", "role", "fault", "copies", "text", F.explode(F.array(F.lit(False), F.lit(True))).alias("final"))
             .withColumn("text", F.when(F.col("final"), F.col("text"))).sortWithinPartitions("conv_id", "final", "place"))
    names = ["conv_id", "illegal", "cost", "audit", "repaired_sha256"]
    id_type = turns.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, schema = None, [], None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("illegal", pa.int64()), ("cost", pa.int64()),
                                ("audit", pa.string()), ("repaired_sha256", pa.string())])
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "final", "role", "fault", "copies", "text"))
            for conv, final, role, fault, copies, text in zip(*columns, strict=True):
                if now is None or now.conv_id != conv:
                    done += [now.close()] if now else []
                    now = Repair(conv)
                if final:
                    now.apply(role, text, copies)
                else:
                    now.note(role, fault, copies)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in done], schema)
                done = []
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(names, now.close(), strict=True))], schema)

    repaired = twice.mapInArrow(run, f"conv_id {id_type.simpleString()}, illegal long, cost long, audit string, repaired_sha256 string")
    found = stats.alias("s").join(repaired.alias("r"), F.col("s.conv_id").eqNullSafe(F.col("r.conv_id"))).select(
        "s.*", *[f"r.{c}" for c in names[1:]])
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        found = (ids.alias("i").join(found.alias("f"), F.col("i.conv_id").eqNullSafe(F.col("f.conv_id")), "left")
                 .select("i.conv_id", *[F.coalesce(f"f.{c}", F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                         F.coalesce("f.audit", F.lit("")).alias("audit"),
                         F.coalesce("f.repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

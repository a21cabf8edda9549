"""Convert differently laid out chat records to canonical turns and one training format.

A record's layout is recognised by the fingerprint of its schema: a hash of its
nested field paths without their types. Each known fingerprint selects a declarative
mapping to turns of (role, text). Everything here is DataFrame expressions.

In the training format a turn is ``### role``, a new line, the text and ``</turn>``.
Where a role or text contains a control string or a backslash, a backslash code stands
for it, so the turns can always be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<role:string,text:string>"
HEAD, FOOT = "### ", "</turn>\n"
# Control strings and the codes that replace them; the backslash comes first.
CODES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"), ("\n", "\\n"))
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class TurnList:
    """A record with one array of turns."""

    field: str
    role: str
    text: str
    other: tuple[str, ...] = ()

    def shape(self) -> str:
        inner = "".join(f"{k}: , " for k in sorted((self.role, self.text, *self.other)))
        return f"OBJECT<{self.field}: ARRAY<OBJECT<{inner[:-2]}>>>"

    def turns(self, record: Column) -> Column:
        given = F.variant_get(record, f"$.{self.field}", f"array<struct<`{self.role}`: string, `{self.text}`: string>>")
        return F.transform(given, lambda t: _turn(t[self.role], t[self.text]))


@dataclass(frozen=True)
class Fields:
    """A record with one field per turn, as (role, field) in speaking order; absent texts are no turns."""

    parts: tuple[tuple[str, str], ...]

    def shape(self) -> str:
        return f"OBJECT<{', '.join(f'{k}: ' for k in sorted(f for _, f in self.parts))}>"

    def turns(self, record: Column) -> Column:
        given = F.array(*(_turn(F.lit(role), F.variant_get(record, f"$.{field}", "string")) for role, field in self.parts))
        return F.filter(given, lambda t: t.text != "")


LAYOUTS = (
    TurnList("turns", "role", "text", ("turn",)),
    TurnList("turns", "role", "text"),
    TurnList("messages", "role", "content"),
    TurnList("conversations", "from", "value"),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def _turn(role: Column, text: Column) -> Column:
    known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    role = F.coalesce(role, F.lit(""))
    return F.struct(F.coalesce(F.try_element_at(known, role), role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def fingerprint(record: Column) -> Column:
    """Hash of a VARIANT record's nested field paths, whatever the types of their values."""
    types = r"(: |<)(STRING|BIGINT|DOUBLE|FLOAT|BOOLEAN|VOID|DATE|BINARY|VARIANT|TIMESTAMP(_NTZ)?|DECIMAL\(\d+,\d+\))(?=[,>])"
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), types, "$1"))


def canonical_turns(records: DataFrame, record: str, layouts: tuple[TurnList | Fields, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``turns``, the (role, text) of each turn of the VARIANT column ``record``.

    Null texts and roles become empty. A record of an unknown layout has null turns.
    """
    mark, turns = F.col("_fingerprint"), F.lit(None).cast(f"array<{TURN}>")
    for layout in layouts:
        turns = F.when(mark == F.xxhash64(F.lit(layout.shape())), layout.turns(F.col(record))).otherwise(turns)
    return records.withColumn("_fingerprint", fingerprint(F.col(record))).withColumn("turns", turns).drop("_fingerprint")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record per conv_id from a table with a row per turn (conv_id, turn, role, text).

    Turns follow their number; null numbers come first, and equal numbers by role and
    text. Repeated rows stay repeated turns. A conversation has to fit into one row.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.to_variant_object(F.struct("turns")).alias("record")
    )


def escape(text: Column, codes: tuple[tuple[str, str], ...]) -> Column:
    for control, code in codes:
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for control, code in reversed(CODES):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text


def format_turns(records: DataFrame, trained: str = "assistant") -> DataFrame:
    """``records`` with ``formatted`` and ``loss_spans`` from their ``turns``.

    A span gives the first character (from 0) and length of a text that the loss covers:
    those of the role ``trained``. Without turns, the format is empty.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(HEAD), escape(t.role, CODES), F.lit("\n")).alias("head"), escape(t.text, CODES[:3]).alias("text"),
        (t.role == trained).alias("trained"),
    ))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,length:int>>").alias("spans"))

    def add(seen: Column, part: Column) -> Column:
        first = seen.at + F.length(part.head)
        span = F.array(F.struct(first.alias("first"), F.length(part.text).alias("length")))
        return F.struct(
            (first + F.length(part.text) + len(FOOT)).alias("at"),
            F.when(part.trained, F.concat(seen.spans, span)).otherwise(seen.spans).alias("spans"),
        )

    joined = F.array_join(F.transform("_parts", lambda p: F.concat(p.head, p.text, F.lit(FOOT))), "")
    return (
        records.withColumn("_parts", F.coalesce(parts, F.array().cast("array<struct<head:string,text:string,trained:boolean>>")))
        .withColumn("formatted", joined)
        .withColumn("loss_spans", F.aggregate("_parts", start, add, lambda seen: seen.spans))
        .drop("_parts")
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    blocks = F.split(formatted, FOOT, -1)
    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.struct(
        unescape(F.substr(F.substring_index(b, "\n", 1), F.lit(len(HEAD) + 1))).alias("role"),
        unescape(F.substr(b, F.length(F.substring_index(b, "\n", 1)) + 2)).alias("text"),
    ))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text that the loss covers, as written by the speakers."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s.first + 1, s.length))), "")


def chat_digests(turn_rows: DataFrame) -> DataFrame:
    """Format every conversation of a turn table and digest what is read back from the output."""
    made = format_turns(canonical_turns(gather_turns(turn_rows), "record")).select("conv_id", "formatted", "loss_spans")
    read = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

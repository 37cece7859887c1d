"""Turn chat records of different layouts into one training format.

A record's fingerprint is a hash of the nested field paths that it fills. It selects a
declarative mapping that says which fields are which turns, so tables of prompts,
instructions and message lists, even mixed in one table, end up as the same list of
turns. The template marks every turn, escapes control strings inside texts so that they
can't forge a turn, and keeps apart the text that training learns from.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


@dataclass(frozen=True)
class Fields:
    """Turns from single fields, in order: (role, field), with optional fields left out when null."""

    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> dict[str, list[str]]:
        return {field: [field] for _, field in self.turns}

    def read(self) -> Column:
        each = [F.when(F.col(f).isNotNull(), _turn(F.lit(role), F.col(f))) for role, f in self.turns]
        return F.array_compact(F.array(*each))


@dataclass(frozen=True)
class Messages:
    """Turns from a list of structs, with the names of its role and text fields."""

    field: str
    role: str
    text: str
    optional = ()

    def paths(self) -> dict[str, list[str]]:
        return {self.field: sorted(f"{self.field}[].{x}" for x in (self.role, self.text))}

    def read(self) -> Column:
        role = lambda m: F.coalesce(F.element_at(F.create_map(*map(F.lit, _ROLES)), m[self.role]), m[self.role])
        return F.transform(self.field, lambda m: _turn(role(m), m[self.text]))


#: Other names of roles, each followed by the name used here.
_ROLES = ("human", "user", "gpt", "assistant", "bot", "assistant", "model", "assistant")

MAPPINGS: tuple[Fields | Messages, ...] = (
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value"),
    Fields((("system", "system"), ("user", "prompt"), ("assistant", "response")), ("system",)),
    Fields((("system", "system"), ("user", "prompt"), ("assistant", "completion")), ("system",)),
    Fields((("user", "instruction"), ("user", "input"), ("assistant", "output")), ("input",)),
)

#: Reads JSON records of any of the known layouts: ``from_json(column, RECORD_SCHEMA)``.
RECORD_SCHEMA = (
    "messages array<struct<role: string, content: string>>, conversations array<struct<from: string, value: string>>, "
    "system string, prompt string, response string, completion string, instruction string, input string, output string"
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def field_paths(name: str, kind: DataType) -> list[str]:
    """The leaves below a field, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(f"{name}[]", kind.elementType)
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f"{name}.{f.name}", f.dataType)]
    return [name]


def fingerprint(records: DataFrame) -> Column:
    """A hash of the known field paths that a row fills; unknown and null fields don't count."""
    known = {p for m in MAPPINGS for paths in m.paths().values() for p in paths}
    filled = []
    for field in sorted(records.schema.fields, key=lambda f: f.name):
        if paths := sorted(known & set(field_paths(field.name, field.dataType))):
            filled.append(F.when(F.col(f"`{field.name}`").isNotNull(), F.lit(",".join(paths))))
    return F.xxhash64(F.concat_ws(",", *filled))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``turns``, a list of (role, text); null roles and texts become empty.

    A row whose fingerprint has no mapping gets null turns, so that it can be counted and
    looked at instead of being guessed.
    """
    print_, turns = fingerprint(records), None
    for m in MAPPINGS:
        if not set(m.paths()) - set(m.optional) <= set(records.columns):
            continue
        present = {k: v for k, v in m.paths().items() if k in records.columns}
        spare = [k for k in m.optional if k in present]
        variants = [set(present) - set(gone) for n in range(len(spare) + 1) for gone in combinations(spare, n)]
        hashes = [F.xxhash64(F.lit(",".join(p for k in sorted(v) for p in present[k]))) for v in variants]
        read = m.read() if set(m.paths()) <= set(records.columns) else Fields(tuple(t for t in m.turns if t[1] in present)).read()
        match = print_.isin(*hashes)
        turns = F.when(match, read) if turns is None else turns.when(match, read)
    if turns is None:
        turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    return records.withColumn("turns", turns)


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record with a ``messages`` list per conversation, from a table of one row per turn.

    Turns are ordered by ``turn``; rows that share one are ordered by role and text, and
    repeated rows stay. A null ``conv_id`` is a conversation of its own.
    """
    content = F.coalesce("text", F.lit(""))
    ordered = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"))))
    return rows.groupBy("conv_id").agg(
        F.transform(ordered, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages")
    )


START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of a control string of common chat templates.
_CONTROL = r"([<\[])(?=\|im_start\||\|im_end\||\|endoftext\||/?s>|<SYS>>|</SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Break control strings with a backslash after their first character; backslashes double."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(canonical: DataFrame) -> DataFrame:
    """Add ``segments`` and ``formatted``, their joined text.

    Each segment is a piece of text and whether training learns from it: only what the
    assistant says, without the marks around it.
    """
    role = lambda t: F.replace(escape(t["role"]), F.lit("\n"), F.lit("\\\n"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), role(t), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == "assistant"),
        piece(F.lit(END), F.lit(False)),
    )))
    return canonical.withColumn("segments", segments).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted text, exactly as they were."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    role = r"(?s)^<\|im_start\|>((?:[^\\\n]|\\.)*+)\n.*$"
    parts = F.filter(F.split(column, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_replace(p, role, "$1")).alias("role"),
        unescape(F.regexp_replace(p, r"(?s)^<\|im_start\|>(?:[^\\\n]|\\.)*+\n", "")).alias("text"),
    ))


def read_learned(segments: str = "segments") -> Column:
    """All text that training learns from, unescaped and joined."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def digest(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the output: what was said, and what is learned."""
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.select("conv_id", "formatted", read_turns("formatted").alias("_turns"), read_learned().alias("_learned"))
        .select(
            "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
            F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format a table of one row per turn: conv_id, turns, segments, formatted."""
    return format_turns(canonical_turns(gather_turns(rows))).drop("messages")

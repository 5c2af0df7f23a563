"""Chat formatting: conversations in many layouts become one string per conversation with a loss mask.

A layout is told by the fingerprint of its nested field paths, for example ``messages[].role``.  Each row hashes the
known paths that it fills, and the hash selects a declarative mapping to turns (role, text).  Turns are then written
with control strings around them; control strings inside texts are escaped, so the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
BREAK = "<|br|>"  # a line break inside a role
LEARNED_ROLE = "assistant"

TURNS = "array<struct<role:string,text:string>>"


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """All nested field paths of a type; ``[]`` stands for the elements of an array."""
    if isinstance(schema, T.StructType):
        return [p for f in schema.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """How one layout looks (its field paths, some of which may be missing) and how its turns are read."""

    name: str
    paths: list[str]
    turns: Callable[[], Column]
    optional: list[str] = field(default_factory=list)

    def fingerprints(self) -> list[str]:
        return [fingerprint(self.paths + list(some)) for n in range(len(self.optional) + 1) for some in combinations(self.optional, n)]


def _turn(role: str, text: str) -> Column:
    return F.struct(F.lit(role).alias("role"), F.col(text).cast("string").alias("text"))


def _pair(question: str, answer: str) -> Callable[[], Column]:
    return lambda: F.array(_turn("user", question), _turn(LEARNED_ROLE, answer))


def _list(column: str, role: str, text: str, names: dict[str, str] | None = None) -> Callable[[], Column]:
    """Turns held in an array of structs; ``names`` translates its role names."""
    def read() -> Column:
        def turn(m: Column) -> Column:
            said = m[role].cast("string")
            for theirs, ours in (names or {}).items():
                said = F.when(m[role] == theirs, ours).otherwise(said)
            return F.struct(said.alias("role"), m[text].cast("string").alias("text"))
        return F.transform(column, turn)
    return read


def _instruction(with_input: bool) -> Column:
    asked = F.concat_ws("\n\n", "instruction", "input") if with_input else F.col("instruction")
    return F.array(F.struct(F.lit("user").alias("role"), asked.cast("string").alias("text")), _turn(LEARNED_ROLE, "output"))


#: Known layouts, the more specific first.
LAYOUTS = [
    Layout("messages", ["messages[].role", "messages[].content"], _list("messages", "role", "content")),
    Layout("conversations", ["conversations[].from", "conversations[].value"],
           _list("conversations", "from", "value", {"human": "user", "gpt": LEARNED_ROLE})),
    Layout("instruction_input", ["instruction", "input", "output"], lambda: _instruction(True)),
    Layout("instruction", ["instruction", "output"], lambda: _instruction(False)),
    Layout("prompt_response", ["prompt", "response"], _pair("prompt", "response")),
    Layout("prompt_completion", ["prompt", "completion"], _pair("prompt", "completion")),
    Layout("question_answer", ["question", "answer"], _pair("question", "answer")),
    Layout("turn_rows", [], lambda: F.array(F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))),
           optional=["role", "text"]),
]


def canonical_turns(df: DataFrame, layouts: list[Layout] | None = None) -> DataFrame:
    """Adds ``layout`` and ``turns`` (role, text) to every row.

    A row's fingerprint covers a layout's own fields that are not null in it, so a table merged from several layouts
    is read row by row and other columns do not matter.  A row of no known layout has null in both columns.
    Input columns of these two names are replaced.
    """
    there, tops = set(field_paths(df.schema)), {f.name for f in df.schema.fields}
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in reversed(layouts or LAYOUTS):
        own = sorted({*known.paths, *known.optional})
        if not there.issuperset(own):
            continue
        top = {p: p.split("[]")[0].split(".")[0] for p in own}
        assert tops.issuperset(top.values())
        filled = F.concat_ws("\n", *[F.when(F.col(top[p]).isNotNull(), p) for p in own])
        fits = F.sha2(filled, 256).isin(known.fingerprints())
        layout = F.when(fits, known.name).otherwise(layout)
        turns = F.when(fits, known.turns().cast(TURNS)).otherwise(turns)
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("layout", "turns")]
    return df.select(*kept, layout.alias("layout"), turns.alias("turns"))


def escaped(text: Column) -> Column:
    """Puts a backslash into everything that could start a control string (``<`` and ``|``, with or without backslashes between)."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str | None = "turn") -> DataFrame:
    """One row per conversation: ``formatted``, and ``loss_spans`` (start, length in characters) of what is learned.

    ``rows`` holds whole conversations or single turns in any known layout.  Turns follow ``turn`` (null first), then
    their place in the row; turns that share both are ordered by role and text.  Null roles and texts are empty.
    Rows of no known layout add no turn.  Rows without a conversation id form one conversation with a null id.
    """
    order = F.col(turn) if turn else F.lit(0)
    said = (canonical_turns(rows).select(F.col(conversation).alias("conversation"), order.alias("turn"), F.posexplode_outer("turns").alias("place", "said"))
            .select("conversation", "turn", "place", F.col("said").isNotNull().alias("known"),
                    F.coalesce("said.role", F.lit("")).alias("role"), F.coalesce("said.text", F.lit("")).alias("text")))
    head = F.concat(F.lit(START), F.regexp_replace(escaped(F.col("role")), "\n", BREAK), F.lit("\n"))
    turns = said.select("*", head.alias("head"), escaped(F.col("text")).alias("body"))
    piece = F.when(F.col("known"), F.concat("head", "body", F.lit(END))).otherwise("")
    ordered = Window.partitionBy("conversation").orderBy("turn", "place", "role", "text")
    placed = (turns.select("*", piece.alias("piece"))
              .withColumn("number", F.row_number().over(ordered))
              .withColumn("end", F.sum(F.length("piece")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    start = F.col("end") - F.length("piece") + F.length("head")
    learned = F.when(F.col("known") & (F.col("role") == LEARNED_ROLE), F.struct(start.alias("start"), F.length("body").alias("length")))
    pieces = F.array_sort(F.collect_list(F.struct("number", "piece", learned.alias("span"))))
    return (placed.groupBy("conversation").agg(pieces.alias("pieces"))
            .select(F.col("conversation").alias(conversation),
                    F.concat_ws("", F.col("pieces.piece")).alias("formatted"),
                    F.filter(F.col("pieces.span"), lambda span: span.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(1), F.length(part) - len(END))
        line = F.instr(body, "\n")
        role = F.regexp_replace(F.substr(body, F.lit(1), line - 1), BREAK.replace("|", r"\|"), "\n")
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(body, line + 1)).alias("text"))
    parts = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"])))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations stored as rows by turn and digests what can be read back from the result.

    Per conversation: its number of turns, a hash of all roles and texts, the length and hash of the text under the loss
    mask, and the length of the formatted string.  Null texts count as empty.
    """
    out = format_conversations(rows.select("conv_id", "turn", "role", "text"))
    turns, learned = read_turns(F.col("formatted")), F.concat_ws("", learned_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.concat_ws("", F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return out.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                      F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))

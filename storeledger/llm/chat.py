"""Chat records of different layouts as canonical turns, and turns as training text.

Data sets store dialogues in different layouts: lists of messages, prompt and
response, instruction with input and output. A record's layout is recognised
by a fingerprint, the hash of its nested field paths, which selects a mapping
written as a SQL expression. Every mapping gives an array of turns, each a
``role`` and a ``text``.

Turns become text by a template that marks where each begins and ends. Control
strings inside texts are escaped so that no text can forge a mark, and reading
the text back restores every turn exactly. Null roles and texts are empty.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
# The escape sign stands for itself as the first, for the start of a mark as the second.
ESCAPE, ESCAPED_SIGN, ESCAPED_MARK, MARK = "␛", "␛e", "␛m", "<|"
LEARNED_ROLE = "assistant"


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    return [path]


def fingerprint(paths: list[str]) -> str:
    """A hash of field paths that does not depend on their order."""
    return hashlib.sha256("\n".join(sorted(p.lower() for p in paths)).encode()).hexdigest()


def _message_list(column: str, role: str, text: str) -> tuple[list[str], str]:
    return ([f"{column}[].{role}", f"{column}[].{text}"],
            f"transform({column}, m -> named_struct('role', m.{role}, 'text', m.{text}))")


def _exchange(prompt: str, answer: str) -> tuple[list[str], str]:
    return ([prompt, answer],
            f"array(named_struct('role', 'user', 'text', {prompt}), "
            f"named_struct('role', 'assistant', 'text', {answer}))")


# Layouts as their field paths and the SQL that gives their turns.
LAYOUTS = (
    _message_list("messages", "role", "content"),
    _message_list("messages", "role", "text"),
    _message_list("turns", "role", "text"),
    (["conversations[].from", "conversations[].value"],
     "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' "
     "WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))"),
    _exchange("prompt", "response"),
    _exchange("prompt", "completion"),
    _exchange("question", "answer"),
    _exchange("instruction", "output"),
    (["instruction", "input", "output"],
     "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', instruction, nullif(input, ''))), "
     "named_struct('role', 'assistant', 'text', output))"),
)
MAPPINGS = {fingerprint(paths): sql for paths, sql in LAYOUTS}


def canonical_turns(records: DataFrame, keys: list[str]) -> DataFrame:
    """Convert records of any known layout; ``keys`` are columns outside the layout.

    Returns the keys and ``turns``. A layout without a mapping is an error
    that names its field paths. A null list has no turns.
    """
    layout = T.StructType([f for f in records.schema if f.name not in keys])
    paths = field_paths(layout)
    mapping = MAPPINGS.get(fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no mapping for records with the fields {', '.join(sorted(paths))}")
    turns = F.transform(F.coalesce(F.expr(mapping), F.array().cast("array<struct<role:string,text:string>>")),
                        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                           F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.select(*keys, turns.alias("turns"))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPED_SIGN)), F.lit(MARK), F.lit(ESCAPED_MARK))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(ESCAPED_MARK), F.lit(MARK)), F.lit(ESCAPED_SIGN), F.lit(ESCAPE))


def format_turns(dialogues: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``formatted`` text and ``loss_spans``.

    A loss span is the start and length, in characters of the formatted text,
    of an assistant's text: what a model is trained to say.
    """
    keys = [c for c in dialogues.columns if c != "turns"]
    written = dialogues.select(*keys, F.explode(F.array(F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
        escape(t["text"]).alias("text"))))).alias("written"))
    span = "struct<start:int,length:int>"
    none = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(so_far: Column, turn: Column) -> Column:
        start, length = so_far["end"] + F.char_length(turn["head"]), F.char_length(turn["text"])
        learned = F.array(F.struct(start.alias("start"), length.alias("length")).cast(span))
        return F.struct((start + length + len(END)).alias("end"),
                        F.when(turn["role"] == LEARNED_ROLE, F.concat(so_far["spans"], learned))
                        .otherwise(so_far["spans"]).alias("spans"))

    return written.select(
        *keys, F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
        .alias("formatted"), F.aggregate("written", none, step, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    parts = F.split(formatted, r"<\|end\|>\n", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        text = F.substring(part, F.char_length(role) + len(TEXT) + 1, F.char_length(part))
        return F.struct(unescape(F.replace(role, F.lit(TURN), F.lit(""))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(parts, lambda p: p != ""), turn)


def read_learned(formatted: Column | str, spans: Column | str) -> Column:
    """All text under the loss mask, unescaped."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(column, s["start"] + 1, s["length"]))), "")


def message_records(rows: DataFrame) -> DataFrame:
    """Rows of ``(conv_id, turn, role, text)`` as one record of messages per conversation.

    Messages are ordered by turn; equal turns by role, then text. Repeated
    rows are repeated messages.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(ordered.alias("messages")).select("conv_id", F.transform(
        "messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("content"))).alias("messages"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what the formatted text reads back as."""
    formatted = format_turns(canonical_turns(message_records(rows), ["conv_id"]))
    back = formatted.select("conv_id", F.explode(F.array(F.struct(
        read_turns("formatted").alias("turns"), read_learned("formatted", "loss_spans").alias("learned"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars")))).alias("r"))
    told = F.array_join(F.transform("r.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("r.turns").cast("bigint").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("r.learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("r.learned").cast("binary"), 256).alias("loss_sha256"), "r.formatted_chars")

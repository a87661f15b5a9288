"""Chat records of many layouts as one canonical, reversible training format.

Chat data arrives as rows of messages, as lists of messages, as instruction and
output, or as prompt and response.  The *fingerprint* of a record is a hash of
the paths of all its nested fields; it selects a declarative mapping that says
which fields hold the turns.  A record with further or missing fields gets the
mapping that shares most fields with it.  So a record's layout is recognised by
its schema, not guessed from its contents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.llm.words import column


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record lie.

    Either ``turns`` lists ``(role, field)`` pairs, or ``role`` and ``text`` name
    the fields of one message; with ``each``, of every message in that list.
    """

    name: str
    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = ""
    text: str = ""


LAYOUTS = (
    Layout("message row", ("role", "text"), role="role", text="text"),
    Layout("messages", ("messages[].content", "messages[].role"), each="messages", role="role", text="content"),
    Layout("conversations", ("conversations[].from", "conversations[].value"), each="conversations", role="from", text="value"),
    Layout("instruction", ("instruction", "output"), turns=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", ("input", "instruction", "output"), turns=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("prompt", ("prompt", "response"), turns=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt with system", ("prompt", "response", "system"), turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)
# Other names for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that tokenizers or templates of common chat models treat as control marks.
CONTROLS = (r"<\|", r"<s>", r"</s>", r"<unk>", r"\[INST\]", r"\[/INST\]", r"<<SYS>>", r"<</SYS>>")
# A control string is its first character, any number of escapes, and the rest.
_FORMS = [(c[1], c[2:]) if c[0] == "\\" else (c[0], c[1:]) for c in CONTROLS]
_ESCAPE = re.compile("|".join(rf"(?<=\{first})(?=\\*{rest})" for first, rest in _FORMS))
_UNESCAPE = re.compile("|".join(rf"(?<=\{first})\\(?=\\*{rest})" for first, rest in _FORMS))
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("layout", pa.string()), ("formatted", pa.string()),
     ("loss_spans", pa.list_(pa.list_(pa.int32())))]
)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves; every element of a list shares the path of the list."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, path + "[]")}
    return {path}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def closest_layout(paths: set[str], layouts: tuple[Layout, ...]) -> Layout | None:
    """The layout that shares most paths with a record and, of several, lacks the fewest.

    None if no layout shares any, or if those that do expect a text where the
    record has nested fields, or the other way round.
    """

    def within(a: str, b: str) -> bool:
        return a.startswith((b + ".", b + "["))

    fitting = [x for x in layouts if not paths.isdisjoint(x.paths) and not any(within(p, u) or within(u, p) for p in paths for u in x.paths)]
    return max(fitting, key=lambda x: (len(paths.intersection(x.paths)), -len(x.paths)), default=None)


def canonical_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn; nulls and missing fields are empty strings."""
    if layout.turns:
        found = [(role, record.get(field)) for role, field in layout.turns]
    else:
        found = [(m.get(layout.role), m.get(layout.text)) for m in (record[layout.each] if layout.each else [record])]
    return [(ROLES.get(r, r) if r else "", "" if t in (None, [], {}) else str(t)) for r, t in found]


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none is left."""
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The formatted turns, and the spans of assistant text, on which a model is trained."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append([at + len(head), at + len(head) + len(body)])
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text, exactly as they were."""
    return [(unescape(r), unescape(t)) for r, t in _TURNS.findall(formatted)]


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format JSON records: ``conv_id, turn, layout, formatted, loss_spans``.

    ``records`` has ``conv_id``, ``turn`` (the record's place in its
    conversation) and ``record``, a JSON object; other columns are ignored.  A
    conversation's text is that of its rows in order of ``turn``, so one of any
    length never has to fit a single task.  Fields that a layout doesn't use are
    ignored, and missing ones are empty.  A record that no layout fits, or that is
    null or no object, keeps its row with null results.
    """
    known = {fingerprint(x.paths): x for x in layouts}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in column(batch, "record").to_pylist():
                record = json.loads(text or "null")
                paths = field_paths(record) if isinstance(record, dict) else set()
                layout = known.get(fingerprint(paths)) or closest_layout(paths, layouts)
                rows.append((layout.name, *format_turns(canonical_turns(record, layout))) if layout else (None, None, None))
            made = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(FORMATTED)[2:])] if rows else [pa.array([], f.type) for f in list(FORMATTED)[2:]]
            yield pa.RecordBatch.from_arrays([column(batch, "conv_id"), column(batch, "turn"), *made], schema=FORMATTED)

    source = records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "record")
    return source.mapInArrow(convert, "conv_id long, turn long, layout string, formatted string, loss_spans array<array<int>>")


def message_records(messages: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as records of the layout "message row"."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return messages.select("conv_id", "turn", record.alias("record"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and summarise each conversation.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  Rows come in order of ``turn``, nulls first, and equal
    turns in order of their text.  They stream through hashes, so a
    conversation of any length needs no more memory than one row.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list[list]) -> pa.RecordBatch:
            found = [(c, n, a.hexdigest(), k, b.hexdigest(), f) for c, n, a, k, b, f in done]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 6, kinds)], names)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        state = None
        for batch in batches:
            done = []
            for conv, text, spans in zip(*(column(batch, c).to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                if state is None or state[0] != conv:
                    done += [state] if state else []
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse_turns(text or ""):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for start, stop in spans or []:
                    trained = unescape(text[start:stop])
                    state[3] += len(trained)
                    state[4].update(trained.encode())
                state[5] += len(text or "")
            yield rows(done)
        yield rows([state] if state else [])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

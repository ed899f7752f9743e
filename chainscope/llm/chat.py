r"""Chat formatting: records of many layouts become one template, with a mask for the loss.

A record's layout is recognised by its schema fingerprint: a hash of its nested field paths, such
as `messages[].role`. The fingerprint selects a declarative mapping, which says where the turns
are and what the layout calls its roles. Turns are then written as

    <|im_start|>role
    text<|im_end|>

Control strings inside a text cannot end a turn: a backslash goes between `<` and `|`, and one
more where there are some already, which `unescape` takes out again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from chainscope.llm.texts import map_texts

TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: What layouts call the three usual roles, besides their own names.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Either `turns` names a list of messages with the fields `role` and `text`, or `fields`
    gives the role of each top-level field, in order; fields of one role that follow each other
    are one turn, with an empty line between. Fields in `optional` may be missing."""

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> Iterator[frozenset[str]]:
        """The field paths of each form that the layout takes."""
        if self.turns:
            every = {self.turns + "[]", f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
        else:
            every = {name for name, _ in self.fields}
        for n in range(len(self.optional) + 1):
            for missing in combinations(self.optional, n):
                yield frozenset(every - set(missing))

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            return [(_role(m.get(self.role)), _text(m.get(self.text))) for m in record[self.turns]]
        found: list[tuple[str, str]] = []
        for name, role in self.fields:
            text = _text(record.get(name))
            if not text and name in self.optional:
                continue
            if found and found[-1][0] == role:
                found[-1] = role, f"{found[-1][1]}\n\n{text}"
            else:
                found.append((role, text))
        return found


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value"),
    Layout("prompt", fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
    Layout("completion", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("instruction", fields=(("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")),
           optional=("system", "input")),
    Layout("question", fields=(("question", "user"), ("answer", "assistant"))),
)


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _role(value: object) -> str:
    return ROLES.get(_text(value), _text(value))


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The nested field paths of a record; elements of a list share theirs."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        yield path + "[]"
        for inner in value:
            yield from field_paths(inner, path + "[]")
    elif path[-2:] != "[]":
        yield path


def schema_fingerprint(paths: frozenset[str]) -> str:
    return xxhash.xxh3_64_hexdigest("\n".join(sorted(paths)))


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(n|\\)", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


@dataclass
class Formatter:
    layouts: tuple[Layout, ...] = LAYOUTS
    by_fingerprint: dict[str, Layout] = field(init=False)

    def __post_init__(self) -> None:
        self.by_fingerprint = {schema_fingerprint(p): layout for layout in self.layouts for p in layout.paths()}

    def format(self, record: str | None) -> tuple[str, str | None, str | None, list[dict] | None]:
        """(fingerprint, layout, formatted text, spans under the loss mask)."""
        try:
            value = json.loads(record or "null")
        except ValueError:
            value = None
        key = schema_fingerprint(frozenset(field_paths(value)))
        layout = self.by_fingerprint.get(key)
        # A conversation without turns has no paths below its list.
        if layout is None and isinstance(value, dict) and len(value) == 1:
            layout = next((x for x in self.layouts if x.turns and value.get(x.turns) == []), None)
        if layout is None:
            return key, None, None, None
        pieces, spans, at = [], [], 0
        for role, text in layout.read(value):
            head, body = f"<|im_start|>{_escape_role(role)}\n", escape(text)
            at += len(head)
            if role == "assistant":
                spans.append({"start": at, "end": at + len(body)})
            at += len(body) + len("<|im_end|>\n")
            pieces += [head, body, "<|im_end|>\n"]
        return key, layout.name, "".join(pieces), spans


def format_chats(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`records` without the JSON text `record` and with

    - `fingerprint`, `layout`: the schema fingerprint and the mapping it selects;
    - `formatted`: the turns in the template;
    - `loss_spans`: {start, end} in code points of each assistant text within `formatted`.

    A record that is NULL, not JSON or of no known layout keeps its row, with its fingerprint and
    NULL for the rest: add a `Layout` for it. NULL texts are empty. Columns of `records` named
    like an output are replaced.
    """
    clashing = [c for c in ("fingerprint", "layout", "formatted", "loss_spans") if c in records.columns]
    return map_texts(records.drop(*clashing), record, "fingerprint string, layout string, formatted string, "
                     "loss_spans array<struct<start: int, end: int>>", lambda: Formatter(layouts).format)


def read_chats(formatted: DataFrame) -> DataFrame:
    """`formatted` with `turns` (role, text) and `loss_text`, both read back from the template."""
    def make() -> Callable:
        def read(text: str | None) -> tuple[str | None, list[dict]]:
            return text, [{"role": _unescape_role(r), "text": unescape(t)} for r, t in TURN.findall(text or "")]
        return read

    parsed = map_texts(formatted.drop("turns"), "formatted", "formatted string, turns array<struct<role: string, text: string>>", make)
    under = F.transform("loss_spans", lambda s: F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))
    plain = F.transform(under, lambda t: F.regexp_replace(t, r"<\\(\\*)\|", "<$1|"))
    return parsed.withColumn("loss_text", F.concat_ws("", plain))


def records_from_turns(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One JSON record of messages for each conversation of a table with a row per turn (`turn`,
    `role`, `text`). Rows with equal `turn` are ordered by role and text; NULLs are empty."""
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = F.array_sort(F.collect_list(F.struct("turn", empty("role"), empty("text"))))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
    return rows.groupBy(conversation).agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation of a table with a row per turn, and describe what the formatted
    text holds when it is read back."""
    chats = read_chats(format_chats(records_from_turns(rows)))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    turns: Column = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return chats.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), digest(turns).alias("turns_sha256"),
                        F.length("loss_text").cast("bigint").alias("loss_chars"), digest(F.col("loss_text")).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))

"""Chat records of any known layout, as canonical turns in one training template.

Records come as JSON: message lists, instructions with an answer, prompts
with a response. The nested field paths of a record are hashed into a
fingerprint; the first record with a new fingerprint selects the declarative
mapping that fits its fields, and all others with that fingerprint use it.

The template marks each turn and escapes every control string inside a text
by a backslash, so a text can neither end its turn nor start another, and
reading the turns back gives the texts unchanged. Turns are formatted row by
row: a conversation of any length is never held in memory.

Rules: a NULL text or role counts as empty. A record that is not JSON or fits
no layout becomes one turn without role or layout that holds the record.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.runtime import prepare

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

# What follows the first character of a control string, in this template and
# in other common ones.
CONTROL_TAIL = r"(?=\|(?:im_start|im_end|endoftext)\|>|/?s>|/?INST\]|</?SYS>>)"

# Role names of the layouts that do not use the canonical ones.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """How one kind of record becomes turns.

    ``turns`` gives a role (``=user``) or its field, and the fields whose
    texts are joined. With ``each`` they are fields of that list's items.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str = ""
    optional: frozenset[str] = frozenset()

    def required(self) -> set[str]:
        fields = {f for role, texts in self.turns for f in (role, *texts) if f[0] != "="} - self.optional
        return {f"{self.each}[].{f}" if self.each else f for f in fields}

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for item in record[self.each] if self.each else [record]:
            for role, fields in self.turns:
                texts = [_text(item.get(f)) for f in fields if f not in self.optional or item.get(f)]
                if texts:
                    name = role[1:] if role[0] == "=" else _text(item.get(role))
                    yield (ROLES.get(name, name) if role == "from" else name), "\n\n".join(texts)


# Tried in this order; the first whose fields a record has is used.
LAYOUTS = (
    Layout("messages", (("role", ("content",)),), each="messages"),
    Layout("conversations", (("from", ("value",)),), each="conversations"),
    Layout("instruction", (("=system", ("system",)), ("=user", ("instruction", "input")), ("=assistant", ("output",))),
           optional=frozenset({"system", "input"})),
    Layout("prompt_response", (("=system", ("system",)), ("=user", ("prompt",)), ("=assistant", ("response",))),
           optional=frozenset({"system"})),
    Layout("prompt_completion", (("=user", ("prompt",)), ("=assistant", ("completion",)))),
    Layout("question_answer", (("=user", ("question",)), ("=assistant", ("answer",)))),
    Layout("turn", (("role", ("text",)),)),
    Layout("message", (("role", ("content",)),)),
)


def _text(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all nested fields; the items of a list share one path."""
    if isinstance(value, dict):
        return {p for key, v in value.items() for name in [f"{path}.{key}" if path else key]
                for p in {name} | field_paths(v, name)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")}
    return set()


def fingerprint(paths: set[str]) -> bytes:
    return hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"), digest_size=16).digest()


class Mapper:
    """Turns of a record by the layout that its fingerprint has selected."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS):
        self.layouts = layouts
        self.selected: dict[bytes, Layout | None] = {}

    def __call__(self, record: str | None) -> tuple[str | None, list[tuple[str | None, str]]]:
        try:
            value = json.loads(record or "")
        except (ValueError, RecursionError):
            return None, [(None, record or "")]
        paths = field_paths(value)
        key = fingerprint(paths)
        if key not in self.selected:
            if len(self.selected) > 100_000:
                self.selected.clear()
            self.selected[key] = next((x for x in self.layouts if x.required() <= paths), None)
        layout = self.selected[key]
        items = value.get(layout.each) if layout and layout.each else []
        if layout is None or any(not isinstance(item, dict) for item in items):
            return None, [(None, record or "")]
        return layout.name, list(layout.read(value))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: the columns of ``records`` but ``record``, and ``layout, position, role, text``."""
    prepare(records.sparkSession)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = Mapper(layouts)
        for batch in batches:
            rows = [(row, name, position, role, text) for row, value in enumerate(batch.column(1))
                    for name, turns in [mapper(value.as_py())] for position, (role, text) in enumerate(turns)]
            owner, *columns = zip(*rows) if rows else [()] * 5
            kinds = pa.string(), pa.int32(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *map(pa.array, columns, kinds)],
                names=["row", "layout", "position", "role", "text"])

    added = ("layout", "position", "role", "text")
    others = [F.col(f"`{c}`") for c in records.columns if c not in (record, *added)]
    rows = records.select(F.struct(F.lit(1).alias("_one"), *others).alias("row"), F.col(record).alias("record"))
    kind = rows.schema["row"].dataType.simpleString()
    turns = rows.mapInArrow(convert, f"row {kind}, layout string, position int, role string, text string")
    return turns.select("row.*", *added).drop("_one")


def escape(text: Column) -> Column:
    """``text`` with a backslash after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, ``loss_start`` and ``loss_length`` for ``role`` and ``text``.

    A conversation is its turns' ``formatted`` in order. The loss covers the
    texts of the assistant; its positions are code points within the turn.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    return turns.select(
        *[F.col(f"`{c}`") for c in turns.columns if c not in ("role", "text", "formatted", "loss_start", "loss_length")],
        F.concat(head, text, F.lit(TURN_END + "\n")).alias("formatted"),
        F.length(head).alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length(text)).otherwise(0).alias("loss_length"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``role``, ``text`` and ``loss_text`` as read from the formatted turns."""
    turn = r"(?s)^<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n$"
    return formatted.withColumns({
        "role": F.url_decode(F.regexp_extract("formatted", turn, 1)),
        "text": unescape(F.regexp_extract("formatted", turn, 2)),
        "loss_text": unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))),
    })


def conversation_digests(turns: DataFrame, id_col: str = "conv_id", order: tuple[str, ...] = ("turn", "position")) -> DataFrame:
    """One row per conversation: ``n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    Digests cover role, line feed, text, line feed of every turn, and the
    texts under the loss, in order. Turns stream through in sorted order, so
    even a conversation with most of all rows needs no memory.
    """
    prepare(turns.sparkSession)
    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = turns.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def finished() -> dict:
            return {"id": current[0], "n_turns": current[1], "turns_sha256": current[2].hexdigest(),
                    "loss_chars": current[3], "loss_sha256": current[4].hexdigest(), "formatted_chars": current[5]}

        for batch in batches:
            kinds = batch.schema.field(0).type
            for conv, role, text, loss, chars in zip(*(c.to_pylist() for c in batch.columns[:5])):
                if current is None or current[0] != conv:
                    if current:
                        done.append(finished())
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(loss)
                current[4].update(loss.encode())
                current[5] += chars
            yield pa.RecordBatch.from_pylist(done, schema=result_schema(kinds))
            done = []
        if current:
            yield pa.RecordBatch.from_pylist([finished()], schema=result_schema(kinds))

    def result_schema(kind: pa.DataType) -> pa.Schema:
        number, text = pa.int64(), pa.string()
        return pa.schema(list(zip(["id", *columns], [kind, number, text, number, text, number])))

    rows = turns.select(F.col(id_col).alias("id"), "role", "text", "loss_text", F.length("formatted").alias("chars"),
                        *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    ordered = rows.repartition("id").sortWithinPartitions("id", *[f"order_{i}" for i in range(len(order))], "role", "text")
    return ordered.mapInArrow(digest, schema).withColumnRenamed("id", id_col)

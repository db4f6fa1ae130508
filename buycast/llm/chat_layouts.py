"""Normalise chat records from different JSON layouts to one turn schema, without UDFs.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. The
fingerprint selects a ``ChatLayout``, which declares the paths of the role and text fields.
Paths that no layout references, such as ids and notes, are ignored.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from buycast.llm.expressions import let
from buycast.operators.frames import unique_column_name, with_column_no_pushdown


def _get_variant_field(record: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(record, f"$.{path}", data_type)


def _constant_map(entries: Mapping[str, str]) -> Column:
    return create_map(*map(lit, chain(*entries.items()))).cast("map<string,string>")


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed ``role``, text at ``path`` and optional extra text at ``detail``."""

    role: str
    path: str
    detail: str | None = None
    optional: bool = False

    def shapes(self) -> list[set[str]]:
        """Return the sets of field paths that match this part."""
        with_detail = [{self.path, self.detail}] if self.detail else []
        return [{self.path}, *with_detail, *([set()] if self.optional else [])]

    def turns(self, record: Column) -> Column:
        """Return a one-turn array, or an empty one if the turn is optional and its text is null."""
        text = _get_variant_field(record, self.path)
        details = (
            [nullif(_get_variant_field(record, self.detail), lit(""))]
            if self.detail
            else []
        )
        full_text = concat_ws("\n\n", text, *details)
        turn = array(struct(lit(self.role).alias("role"), full_text.alias("text")))
        return F.slice(turn, 1, text.isNotNull().cast("int")) if self.optional else turn


@dataclass(frozen=True)
class MessageTurns:
    """Turns with a role field, read from the array at ``within`` or else from the record itself."""

    role: str
    text: str
    within: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[set[str]]:
        """Return the sets of field paths that match this part."""
        prefix = f"{self.within}[]." if self.within else ""
        return [{prefix + self.role, prefix + self.text}]

    def turns(self, record: Column) -> Column:
        """Return the turns as an array."""

        def to_turn(message: Column) -> Column:
            role = coalesce(_get_variant_field(message, self.role), lit(""))
            return struct(
                coalesce(_constant_map(self.aliases)[role], role).alias("role"),
                coalesce(_get_variant_field(message, self.text), lit("")).alias("text"),
            )

        messages = (
            _get_variant_field(record, self.within, "array<variant>")
            if self.within
            else array(record)
        )
        return transform(messages, to_turn)


@dataclass(frozen=True)
class ChatLayout:
    """A named JSON layout for a conversation, with its parts in turn order."""

    name: str
    parts: Sequence[FixedRoleTurn | MessageTurns]

    def shapes(self) -> Iterator[set[str]]:
        """Return every set of field paths that matches this layout."""
        combinations = product(*(part.shapes() for part in self.parts))
        return filter(None, (set().union(*combination) for combination in combinations))

    def turns(self, record: Column) -> Column:
        """Return all turns of a record as an array of ``role`` and ``text`` structs."""
        return concat(*(part.turns(record) for part in self.parts))


_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    ChatLayout("messages", [_SYSTEM_TURN, MessageTurns("role", "content", "messages")]),
    ChatLayout(
        "speakers",
        [_SYSTEM_TURN, MessageTurns("from", "value", "conversations", _SPEAKER_ROLES)],
    ),
    ChatLayout("turn", [MessageTurns("role", "text")]),
    ChatLayout("event", [MessageTurns("message.author.role", "message.body")]),
    ChatLayout(
        "prompt",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "completion", optional=True),
        ],
    ),
    ChatLayout(
        "instruction",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "instruction", "input"),
            FixedRoleTurn("assistant", "output", optional=True),
        ],
    ),
    ChatLayout(
        "question",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "question", "context"),
            FixedRoleTurn("assistant", "answer"),
        ],
    ),
)


def field_paths(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return the leaf paths of a variant, up to ``depth`` levels deep; ``[]`` marks an array."""
    prefix = lit(None).cast("string") if prefix is None else prefix
    if not depth:
        return array(prefix)

    def get_entry_paths(entry: Column) -> Column:
        return field_paths(
            entry["value"], depth - 1, concat_ws(".", prefix, entry["key"])
        )

    def get_item_paths(item: Column) -> Column:
        return field_paths(item, depth - 1, concat_ws("", prefix, lit("[]")))

    entries = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    items = try_variant_get(value, "$", "array<variant>")
    nested_paths = flatten(
        coalesce(transform(entries, get_entry_paths), transform(items, get_item_paths))
    )
    return coalesce(nested_paths, array(prefix))


def _detect_layout(record: Column, layouts: Sequence[ChatLayout]) -> Column:
    """Return the name of the layout matching the record's fingerprint, or null."""
    layout_names, known_paths = {}, set()
    for layout in layouts:
        for paths in layout.shapes():
            fingerprint = hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{layout.name} and {layout_names[fingerprint]} have the same fields"
                )
            known_paths |= paths
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    matched_paths = array_intersect(
        lit(sorted(known_paths)), field_paths(record, depth + 1)
    )
    return _constant_map(layout_names)[
        sha2(array_join(sort_array(matched_paths), "\n"), 256)
    ]


def normalise_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``column`` and add ``layout`` and ``turns`` columns, without a shuffle.

    Null roles and texts become empty strings. Records that are null, are invalid JSON or match no
    layout are kept with both columns null, so that they can be counted or quarantined.
    """
    temp_column = unique_column_name("parsed", records)
    record = col(temp_column)

    def apply_layout(name: Column) -> Column:
        turns = coalesce(
            *(when(name == layout.name, layout.turns(record)) for layout in layouts)
        )
        return struct(name.alias("layout"), turns.alias("turns"))

    records = with_column_no_pushdown(records, temp_column, try_parse_json(column))
    records = with_column_no_pushdown(
        records, temp_column, let(_detect_layout(record, layouts), apply_layout)
    )
    return records.withColumns(
        {name: record[name] for name in ("layout", "turns")}
    ).drop(temp_column)

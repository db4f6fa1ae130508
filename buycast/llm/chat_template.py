"""Format normalised turns as training text with a loss mask, and parse it back, without UDFs.

A turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
Text is escaped to prevent special token injection: wherever ``<`` is followed by zero or more
backslashes and ``|``, one backslash is added. This is reversible and leaves other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    floor,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape ``text`` so that it contains no ``<|``."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(records: DataFrame, records_per_part: int = 256) -> DataFrame:
    """Render conversations as rows of ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    ``records`` has ``conv_id``, an integer ``position`` and ``turns`` from ``normalise_turns``;
    other columns are ignored. Each part covers ``records_per_part`` positions, so a very long
    conversation is split across rows and tasks. Concatenate its parts in ascending order, nulls
    last, to get the full text. A loss span is the 1-based ``start`` and the ``length``, in code
    points, of one escaped assistant text within its part.

    Records with a null position sort last. Ties are broken by content, and duplicates are kept.
    Records without turns produce no output.
    """
    role = col("turn.role")
    text = col("turn.text")
    header = concat(lit(TURN_START), url_encode(role), lit("\n"))
    rendered_turn = concat(header, escape(text), lit(TURN_END))
    turns = records.select(
        "conv_id",
        "position",
        floor(col("position") / records_per_part).alias("part"),
        # Keeps the turns of one record together when several records share a position.
        when(size("turns") > 1, xxhash64("turns")).alias("record"),
        posexplode("turns").alias("index", "turn"),
    )

    part_window = Window.partitionBy("conv_id", "part").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_window = part_window.orderBy(
        col("position").asc_nulls_last(), "record", "index", "turn"
    )
    length = F.length(escape(text))
    start = (
        F.sum(F.length(rendered_turn)).over(running_window) - len(TURN_END) - length + 1
    )
    span = struct(start.cast("int").alias("start"), length.alias("length"))
    turn_with_offset = struct(
        start.alias("start"),
        rendered_turn.alias("text"),
        when(role == "assistant", span).alias("span"),
    )
    return (
        turns.select("conv_id", "part", turn_with_offset.alias("placed"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("placed")).alias("placed"))
        .select(
            "conv_id",
            "part",
            array_join("placed.text", "").alias("formatted"),
            array_compact("placed.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text`` structs."""

    def parse_turn(rendered_turn: Column) -> Column:
        header = substring_index(rendered_turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        text = unescape(substr(rendered_turn, F.length(header) + 2))
        return struct(role.alias("role"), text.alias("text"))

    segments = split(formatted, re.escape(TURN_END))
    return transform(array_remove(segments, ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"], span["length"])),
    )

"""Helpers for running Python UDFs on full texts in bounded memory and converting text to arrays."""

import re
import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from buycast.operators.frames import unique_column_name, with_column_no_pushdown
from buycast.session import ship_package

CHUNK_CHARS = 2**18

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_RESULT_ROWS = 128
_WHITESPACE = re.compile(r"[\x20\x09-\x0D]")


def sanitised_text(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship this package to Python workers and limit Arrow batches to a few megabytes.

    Each batch is copied several times off-heap, and text data fills Spark's default 64 MB limit.
    An existing session setting is preserved. A text larger than the limit is still passed intact.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable, ddl: str, in_lists: bool = False
) -> DataFrame:
    """Apply ``func`` to each ``input_col`` value and add its result tuple as the ``ddl`` columns.

    ``func`` is broadcast, so its model is sent only once and its caches persist across tasks.
    If ``in_lists`` is true, ``func`` takes a batch of values as a list and returns a tuple for each.
    """
    spark = df.sparkSession
    prepare_text_tasks(spark)
    func_bc = spark.sparkContext.broadcast(func)
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _RESULT_ROWS):
                values = batch.slice(start, _RESULT_ROWS)
                if in_lists:
                    yield pa.array(func_bc.value(values.to_pylist()), arrow_type)
                else:
                    yield pa.array(
                        [func_bc.value(value.as_py()) for value in values], arrow_type
                    )

    result = unique_column_name("result", df)
    computed = with_column_no_pushdown(df, result, compute(input_col))
    return computed.withColumns(
        {name: col(result)[name] for name in schema.names}
    ).drop(result)


def chunk_text(text: str, chunk_size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split ``text`` at whitespace into contiguous chunks of about ``chunk_size`` characters."""
    start = 0
    while start < len(text):
        separator = _WHITESPACE.search(text, start + chunk_size)
        end = separator.end() if separator else len(text)
        yield text[start:end]
        start = end


def code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def character_classes(*patterns: str) -> np.ndarray:
    """Map each code point to the 1-based index of its first matching pattern, or 0 if none."""
    all_codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = all_codes.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.zeros(len(all_codes), np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        for match in regex.finditer(f"{pattern}+", characters):
            classes[match.start() : match.end()] = class_id
    return classes


def letter_codes(text: str) -> np.ndarray:
    """Return lowercase letter code points, with a single 0 before and after each run of letters."""
    codes = code_points(f" {text.lower()} ")
    is_letter = character_classes(r"[\p{L}\p{M}]").take(codes).view(bool)
    keep_mask = np.concatenate(([True], is_letter[1:] | is_letter[:-1]))
    return (codes * is_letter)[keep_mask].astype(np.uint64)

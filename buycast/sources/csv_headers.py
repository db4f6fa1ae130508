"""Load CSV files with arbitrary schemas, using their header names and inferred types."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    explode,
    get,
    inline,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from buycast.functions.csv_fields import field_text, split_record
from buycast.operators.encoding import select_with_unique_names
from buycast.operators.frames import (
    MAX_BROADCAST_BYTES,
    estimate_size_bytes,
    with_column_no_pushdown,
)
from buycast.operators.lookups import join_lookup
from buycast.schema import LINE_KEYS
from buycast.session import run_concurrently
from buycast.sources.csv_schema import narrowest_type_index, type_name
from buycast.sources.storage import write_table

_VALUE_TYPES = ("bigint", "double", "string")


class LoadedTable(NamedTuple):
    """The typed ``rows``, the column ``names`` of each loaded file, and each column's type."""

    rows: DataFrame
    headers: DataFrame
    types: Mapping[str, str]

    def cells(self) -> DataFrame:
        """Unpivot to one row per line and column of its file, with one value column per type."""

        def build_cell(position: int, name: str, dtype: str) -> Column:
            values = (
                col(f"c{position}") if t == dtype else lit(None) for t in _VALUE_TYPES
            )
            return struct(lit(name), lit(dtype), *values).cast(cell_type)

        value_fields = ", ".join(f"{dtype}_value {dtype}" for dtype in _VALUE_TYPES)
        cell_type = f"struct<column_name string, column_type string, {value_fields}>"
        all_cells = array(
            *(build_cell(i, *column) for i, column in enumerate(self.types.items()))
        )
        cells_in_header = F.filter(
            all_cells.cast(f"array<{cell_type}>"),
            lambda cell: array_contains("names", cell["column_name"]),
        )
        rows = self.rows.toDF(*LINE_KEYS, *(f"c{i}" for i in range(len(self.types))))
        with_headers = join_lookup(
            rows, self.headers, ["file_name"], ["line_no"], "inner"
        )
        return with_headers.select(*LINE_KEYS, inline(cells_in_header))


def _validate_headers(lines: DataFrame, output: str) -> DataFrame:
    """Return ``file_name``, ``header`` and ``names`` for each file with a valid header.

    Invalid files are recorded in ``refused_files``.
    """
    names = col("names")
    reason = (
        when(isnull("header"), "no_header")
        .when(names.isNull(), "bad_quoting")
        .when(array_contains(names, ""), "empty_name")
        .when(size(array_distinct(names)) < size(names), "repeated_name")
    )
    headers = (
        lines.groupBy("file_name")
        .agg(F.max(when(col("line_no") == 1, col("line"))).alias("header"))
        .withColumn("names", split_record(col("header")))
    )
    files = write_table(headers.withColumn("reason", reason), output, "files")
    write_table(files.select("file_name", "reason").dropna(), output, "refused_files")
    return files.filter(isnull("reason")).drop("reason")


def _infer_column_types(
    records: DataFrame, headers: DataFrame, output: str
) -> dict[str, str]:
    """Return each column's narrowest type across all files, sorted by column name.

    The result is also written to the ``columns`` table.
    """
    cells = records.select(
        inline(arrays_zip("names", "fields")).alias("column_name", "field")
    )
    cell_types = cells.select(
        "column_name", narrowest_type_index(col("field")).alias("type")
    )
    header_columns = headers.select(explode("names").alias("column_name"))
    types = (
        cell_types.unionByName(header_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(type_name(F.max("type")).alias("column_type"))
    )
    columns = write_table(types, output, "columns")
    if estimate_size_bytes(columns) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"the headers name more columns than a table can have; see {output}"
        )
    return dict(sorted(columns.collect()))


def load_by_header(lines: DataFrame, output: str) -> LoadedTable:
    """Load CSV files into one typed table with a column per header name.

    Missing columns and fields are null in the ``rows`` table. Column names are matched exactly;
    see ``select_with_unique_names`` for names that differ only in case. A file is rejected if its
    header is missing or malformed, or has an empty or duplicate name. Empty lines and repeated
    headers are skipped. Lines with malformed quoting or too many fields go to ``quarantine``.
    """
    headers = _validate_headers(lines, output)
    line = col("line")
    data_lines = join_lookup(lines, headers, ["file_name"], ["line_no"], "inner")
    data_lines = data_lines.filter((line != "") & (line != col("header")))
    parsed = with_column_no_pushdown(
        data_lines, "fields", transform(split_record(line), field_text)
    )
    reason = when(isnull("fields"), "bad_quoting").when(
        size("fields") > size("names"), "too_many_fields"
    )
    records = parsed.filter(reason.isNull())
    rejected = parsed.select(*LINE_KEYS, "line", reason.alias("reason")).dropna()
    types, _ = run_concurrently(
        lines.sparkSession,
        [
            lambda: _infer_column_types(records, headers, output),
            lambda: write_table(rejected, output, "quarantine"),
        ],
    )
    values = [
        get("fields", (array_position("names", name) - 1).cast("int")).cast(dtype)
        for name, dtype in types.items()
    ]
    rows = select_with_unique_names(
        records, [*LINE_KEYS, *types], [*LINE_KEYS, *values]
    )
    return LoadedTable(write_table(rows, output, "rows"), headers.drop("header"), types)

"""Queries that ingest CSV files and that filter, union and join customer tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buycast.functions.missing import nan_to_null
from buycast.operators.frames import union_with_tag
from buycast.operators.score_logs import attach_predictions
from buycast.plans import sql_parts as sql
from buycast.schema import ATTRIBUTES, CUSTOMER_SCHEMA, ID, LABEL, NUMERIC_COLUMNS
from buycast.session import run_concurrently
from buycast.sources.csv_headers import load_by_header
from buycast.sources.csv_lines import (
    judge_lines,
    load_aligned_lines,
    load_lines,
    write_quarantine,
)
from buycast.sources.csv_schema import infer_columns
from buycast.sources.storage import resolve_output_dir
from buycast.sources.tables import (
    union_customers,
    read_csv_lines,
    read_customers,
    read_table,
    read_training,
)

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_FIELDS = f"""
    CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line, ',{_FIELD}', 1)] END"""
_NULL_TOKENS = "('', '?', 'nan', 'NaN', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null')"
_INTEGER = "' *[+-]?[0-9]+ *'"
_DECIMAL = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"
_CELL = {
    name: f"cells[{position}]"
    for position, name in enumerate(CUSTOMER_SCHEMA.names, start=1)
}
_TYPED_COLUMNS = ", ".join(CUSTOMER_SCHEMA.names)


def _parse_number_sql(cell: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({cell}, {pattern}) THEN try_cast({cell} AS {sql_type}) END"


def validated_lines_sql(table: str) -> str:
    """Build a SELECT that parses a table's data lines into typed columns and a rejection reason."""
    numeric_exprs = ", ".join(
        f"{_parse_number_sql(_CELL[n], _DECIMAL, 'DOUBLE')} AS {n}"
        for n in NUMERIC_COLUMNS
    )
    has_parse_error = " OR ".join(
        f"{n} IS NULL AND {_CELL[n]} IS NOT NULL" for n in (*NUMERIC_COLUMNS, LABEL)
    )
    return f"""
    SELECT *, CASE WHEN cells IS NULL THEN 'bad_quoting' WHEN len(cells) > 12 THEN 'too_many_fields'
        WHEN id IS NULL THEN 'bad_id' WHEN {has_parse_error} THEN 'bad_number' END AS reason
    FROM (
        SELECT *, {_parse_number_sql(_CELL[ID], _INTEGER, "BIGINT")} AS id, {numeric_exprs},
            {_CELL["area"]} AS area, {_CELL["gender"]} AS gender,
            {_parse_number_sql(_CELL[LABEL], _INTEGER, "INT")} AS purchase
        FROM (
            SELECT *, [CASE WHEN f NOT IN {_NULL_TOKENS} THEN f END FOR f IN fields] AS cells
            FROM (SELECT *, {_FIELDS} AS fields FROM {table} WHERE line_no <> 1 AND line <> '')))"""


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the training CSV files into a typed table, written alongside its quarantine table."""
    lines = read_csv_lines(spark, data_dir, "training_csv")
    return load_lines(lines, resolve_output_dir(spark, output)).drop("line_no")


CSV_SCAN_SQL = f"""
SELECT file_name, {_TYPED_COLUMNS} FROM ({validated_lines_sql("training_csv")}) WHERE reason IS NULL"""


def csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid training lines and return them with file, line number and reason."""
    lines = read_csv_lines(spark, data_dir, "training_csv")
    return write_quarantine(judge_lines(lines), resolve_output_dir(spark, output))


CSV_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason
FROM ({validated_lines_sql("training_csv")}) WHERE reason IS NOT NULL"""


def align_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map scoring CSVs to the training schema by position, rejecting column count mismatches."""
    lines = read_csv_lines(spark, data_dir, "scoring_csv")
    return load_aligned_lines(lines, resolve_output_dir(spark, output)).drop("line_no")


ALIGN_COLUMNS_SQL = f"""
SELECT file_name, {_TYPED_COLUMNS} FROM ({validated_lines_sql("scoring_csv")})
WHERE reason IS NULL
  AND file_name IN (SELECT file_name FROM scoring_csv WHERE line_no = 1 AND len({_FIELDS}) = 12)"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every training and scoring file from all of its lines."""
    lines = union_customers(
        *(read_csv_lines(spark, data_dir, n) for n in ("training_csv", "scoring_csv"))
    )
    return infer_columns(lines, ("source", "file_name"))


_RECORDS = f"""records AS (
    SELECT *, {_FIELDS} AS fields
    FROM ({sql.union_per_column("SELECT '{0}' AS source, * FROM {0}_csv", ["training", "scoring"])})
    WHERE line <> '')"""
_INFERRED_TYPE = f"""CASE WHEN count(cell) = 0 THEN 'double'
    WHEN count(cell) = count({_parse_number_sql("cell", _INTEGER, "BIGINT")}) THEN 'bigint'
    WHEN bool_and(regexp_full_match(cell, {_DECIMAL})) THEN 'double'
    ELSE 'string' END"""
CSV_INFER_SCHEMA_SQL = f"""
WITH {_RECORDS},
headers AS (
    SELECT source, file_name, len(fields) AS width, unnest(fields) AS column_name,
        generate_subscripts(fields, 1)::INT AS column_no
    FROM records WHERE line_no = 1),
cells AS (
    SELECT h.*, r.line_no,
        CASE WHEN r.fields[column_no] NOT IN {_NULL_TOKENS} THEN r.fields[column_no] END AS cell
    FROM headers h LEFT JOIN records r ON r.source = h.source AND r.file_name = h.file_name
        AND r.line_no <> 1 AND len(r.fields) <= h.width)
SELECT source, file_name, column_no, column_name, {_INFERRED_TYPE} AS inferred_type,
    count(cell) AS n_values, count(line_no) - count(cell) AS n_missing
FROM cells GROUP BY source, file_name, column_no, column_name"""


def csv_load_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the training and scoring files by header name with inferred types, one row per cell."""
    output, sources = resolve_output_dir(spark, output), ("training", "scoring")

    def load_cells(source: str) -> DataFrame:
        lines = read_csv_lines(spark, data_dir, f"{source}_csv")
        return load_by_header(lines, f"{output}/{source}").cells()

    cell_dfs = run_concurrently(
        spark, [partial(load_cells, source) for source in sources]
    )
    return union_with_tag(dict(zip(sources, cell_dfs, strict=True)))


CSV_LOAD_BY_HEADER_SQL = f"""
WITH {_RECORDS},
cells AS (
    SELECT *, CASE WHEN field NOT IN {_NULL_TOKENS} THEN field END AS cell
    FROM (
        SELECT source, file_name, r.line_no, unnest(h.fields) AS column_name,
            unnest(r.fields) AS field
        FROM records h JOIN records r USING (source, file_name)
        WHERE h.line_no = 1 AND NOT list_contains(h.fields, '')
            AND list_unique(h.fields) = len(h.fields)
            AND r.line <> h.line AND len(r.fields) <= len(h.fields))),
types AS (SELECT source, column_name, {_INFERRED_TYPE} AS column_type FROM cells GROUP BY ALL)
SELECT source, file_name, line_no, column_name, column_type,
    CASE column_type WHEN 'bigint' THEN try_cast(cell AS BIGINT) END AS bigint_value,
    CASE column_type WHEN 'double' THEN try_cast(cell AS DOUBLE) END AS double_value,
    CASE column_type WHEN 'string' THEN cell END AS string_value
FROM cells JOIN types USING (source, column_name)"""


def filter_by_class(
    spark: SparkSession, data_dir: str, class_label: int = 1
) -> DataFrame:
    """Return the training customers of one class, with NaN replaced by null."""
    return nan_to_null(read_training(spark, data_dir).filter(col(LABEL) == class_label))


FILTER_BY_CLASS_SQL = f"""
SELECT id, {sql.CLEAN_ATTRIBUTES}, purchase FROM training_rows WHERE purchase = 1"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training, scoring and feed tables by column name, keeping duplicates."""
    training, scoring = read_customers(spark, data_dir)
    feed = read_table(spark, data_dir, "scoring_feed").select(ID, *ATTRIBUTES)
    return nan_to_null(
        union_with_tag({"training": training, "scoring": scoring, "feed": feed})
    )


UNION_ALL_SQL = f"""
WITH {sql.CUSTOMERS}
SELECT * FROM customers
UNION ALL SELECT 'feed', id, {sql.CLEAN_ATTRIBUTES}, NULL FROM scoring_feed"""


def attach_by_id(
    spark: SparkSession, data_dir: str, model: str = "forest"
) -> DataFrame:
    """Left join one model's logged predictions onto the customers and their labels by id."""
    customers = union_customers(*read_customers(spark, data_dir)).select(
        "source", ID, "area", LABEL
    )
    return attach_predictions(
        customers, read_table(spark, data_dir, "model_scores"), model
    )


ATTACH_BY_ID_SQL = f"""
WITH {sql.CUSTOMERS}
SELECT source, id, area, purchase, probability, (probability > 0.5)::INT AS prediction
FROM customers LEFT JOIN (
    SELECT DISTINCT id, probability FROM model_scores
    WHERE model = 'forest' AND NOT isnan(probability)) USING (id)"""

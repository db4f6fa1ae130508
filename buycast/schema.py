"""Table schemas and column groups for the customer data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = "id"
LABEL = "purchase"
CLASSES = (0, 1)

# All attributes in table order, followed by the subsets used by each processing step.
ATTRIBUTES = (
    "score",
    "area",
    "gender",
    "age",
    "using_time",
    "balance",
    "usage",
    "card",
    "active",
    "salary",
)
NUMERIC_COLUMNS = (
    "score",
    "age",
    "using_time",
    "balance",
    "usage",
    "card",
    "active",
    "salary",
)
CATEGORICAL_COLUMNS = ("area", "gender")
DISCRETE_COLUMNS = ("age", "area", "gender")
NULL_FLAG_COLUMNS = tuple(name for name in ATTRIBUTES if name != "area")
SCALED_COLUMNS = ("balance", "salary")

# Salaries below this threshold are treated as data entry errors.
SALARY_FLOOR = 1796.0

MODEL_FAMILIES = ("logistic", "svm", "forest", "depthwise", "leafwise")

_ATTRIBUTE_FIELDS = [
    StructField(name, StringType() if name in CATEGORICAL_COLUMNS else DoubleType())
    for name in ATTRIBUTES
]

CUSTOMER_SCHEMA = StructType(
    [StructField(ID, LongType()), *_ATTRIBUTE_FIELDS, StructField(LABEL, IntegerType())]
)

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField(ID, LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("sent_at", TimestampNTZType()),
        *_ATTRIBUTE_FIELDS,
    ]
)

SCORE_LOG_SCHEMA = StructType(
    [
        StructField(ID, LongType()),
        StructField("model", StringType()),
        StructField("split", StringType()),
        StructField("probability", DoubleType()),
        StructField("scored_at", TimestampNTZType()),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# IDs are not unique in the CSV input, so CSV rows are keyed by file name and line number.
LINE_KEYS = ("file_name", "line_no")

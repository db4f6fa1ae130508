"""Small test tables covering edge cases. All data, including the malformed lines, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from buycast.schema import ATTRIBUTES, CATEGORICAL_COLUMNS

NAN = math.nan
AREAS = [
    "north",
    "North",
    "north ",
    "",
    "?",
    'the "old" town',
    "east, far",
    "St. Ann",
    "back`tick",
    "${env:HOME}",
    "café",
    "café",
    "ｚ",
    "\U0001d49c",
    "two\nlines",
    "back\\slash",
]
GENDERS = ["F", "M", "F", "M", "f", "M "]
MODELS = ["logistic", "svm", "forest", "depthwise", "leafwise", "Forest", "a/b c", ""]

_ATTRIBUTE_TYPES = {
    name: "string" if name in CATEGORICAL_COLUMNS else "double" for name in ATTRIBUTES
}
_CUSTOMER_TYPES = {"id": "int64", **_ATTRIBUTE_TYPES, "purchase": "int32"}
_LINE_TYPES = {"file_name": "string", "line_no": "int64", "line": "string"}
_TIMESTAMP_TYPE = "timestamp[us]"
TABLE_SCHEMAS = {
    "training_rows": _CUSTOMER_TYPES,
    "scoring_rows": {
        f"c{i}": dtype for i, dtype in enumerate(_CUSTOMER_TYPES.values())
    },
    "training_csv": _LINE_TYPES,
    "scoring_csv": _LINE_TYPES,
    "scoring_feed": {
        "event_id": "int64",
        "id": "int64",
        "changed_at": _TIMESTAMP_TYPE,
        "sent_at": _TIMESTAMP_TYPE,
        **_ATTRIBUTE_TYPES,
    },
    "model_scores": {
        "id": "int64",
        "model": "string",
        "split": "string",
        "probability": "double",
        "scored_at": _TIMESTAMP_TYPE,
    },
    "search_candidates": {
        "candidate_id": "int64",
        "search_name": "string",
        "folds": "int32",
        "settings": "string",
    },
    "fold_scores": {
        "candidate_id": "int64",
        "id": "int64",
        "fold": "int32",
        "probability": "double",
    },
    "round_margins": {
        "id": "int64",
        "run_name": "string",
        "fold": "int32",
        "margins": "list",
    },
    "stored_models": {"model": "string", "kind": "string", "intercept": "double"},
    "model_weights": {"model": "string", "feature": "string", "weight": "double"},
    "model_trees": {
        "model": "string",
        "tree": "int64",
        "node": "int64",
        "feature": "string",
        "threshold": "double",
        "node_value": "double",
    },
}

CSV_HEADER = ",".join(_CUSTOMER_TYPES)
# Edge-case CSV lines, mapped to their expected status or rejection reason.
EDGE_CASE_LINES = {
    "": "skipped",
    "7": "accepted",
    ' +8 , 3.1E+04 ,"a ""b"", c", f ,.5,5.,"?",N/A,"",#N/A,-0,"1"': "accepted",
    "-9223372036854775808,null,NULL,n/a,nan,NaN,NA,,,,1e-3,9": "accepted",
    '9,600,"unclosed': "bad_quoting",
    '9,600,in"side,F': "bad_quoting",
    '9,600,"closed"early,F': "bad_quoting",
    "9,1,a,F,1,1,1,1,1,1,1,1,": "too_many_fields",
    "x,1,a,F,1,1,1,1,1,1,1,1,1": "too_many_fields",
    " ": "bad_id",
    "?,600": "bad_id",
    "9.0,word": "bad_id",
    "9223372036854775808": "bad_id",
    "٩": "bad_id",
    CSV_HEADER: "bad_id",
    "9,Infinity": "bad_number",
    "9,1d": "bad_number",
    "9, ?": "bad_number",
    "9,\t1": "bad_number",
    "9,1,a,F,1,1,1,1,1,1,1,1.0": "bad_number",
    "9,1,a,F,1,1,1,1,1,1,1,2147483648": "bad_number",
}


def write_parquet_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (
            column,
            pa.list_(pa.float64()) if dtype == "list" else pa.type_for_alias(dtype),
        )
        for column, dtype in TABLE_SCHEMAS[table_name].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_parquet_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_csv_files(data_dir: Path, files: dict[str, list[str]]) -> str:
    data_dir.mkdir()
    for name, lines in files.items():
        (data_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(data_dir)


def customers(
    count: int, first_id: int, seed: int, areas: list[str] = AREAS
) -> list[tuple]:
    """Generate customers who are more likely to buy if older, inactive or holding four products."""
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        age = rng.randint(18, 75)
        usage = rng.randint(1, 4)
        active = rng.randint(0, 1)
        values = [
            rng.randint(300, 900),
            rng.choice(areas),
            rng.choice(GENDERS),
            age,
            rng.randint(0, 9),
            rng.choice([0, rng.uniform(-500, 9e4)]),
            usage,
            rng.randint(0, 1),
            active,
            rng.choice([0, 1796, rng.uniform(500, 8e4), rng.uniform(500, 8e4)]),
        ]
        odds = math.exp((age - 52) / 6 - 1.5 * active + 2 * (usage == 4))
        label = int(rng.random() < odds / (1 + odds))
        for position, value in enumerate(values):
            missing_values = [None] if isinstance(value, str) else [None, NAN]
            if rng.random() < 0.05 or index == 3:
                values[position] = rng.choice(missing_values)
        label = {5: None, 6: 9}.get(index % 50, label)
        rows.append((first_id + 7 * index, *values, label))
    return rows


def format_csv_line(row: tuple) -> str:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""').replace("\n", " ") + '"'
        return "?" if value is None else str(value)

    return ",".join(map(format_field, row))


def enumerate_file_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def generate_training_files() -> dict[str, list[str]]:
    lines = [format_csv_line(row) for row in customers(400, 10**10, seed=3)]
    return {
        "a.csv": [CSV_HEADER, *lines[:300], *EDGE_CASE_LINES, *lines[:5]],
        "b +1.csv": [CSV_HEADER, *EDGE_CASE_LINES, *lines[300:]],
        "only header.csv": [CSV_HEADER],
        "empty header.csv": ["", lines[0]],
    }


def generate_scoring_files() -> dict[str, list[str]]:
    lines = [
        format_csv_line((*row[:-1], None)) for row in customers(60, 2 * 10**10, seed=4)
    ]
    header = '"cust, no",' + ",".join(reversed(list(_CUSTOMER_TYPES)[1:]))
    return {
        "a.csv": [header, *lines, *EDGE_CASE_LINES, lines[0]],
        "narrow.csv": ["a,b,c,d,e,f,g,h,i,j,k", lines[1], "1,2"],
        "wide.csv": [CSV_HEADER + ",extra", lines[2]],
        "broken.csv": ['"' + CSV_HEADER, lines[3]],
    }


def _add_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime | None:
    hours = 8 * rng.randrange(13)
    return datetime(2030, 1, 1) + timedelta(hours=hours) if hours else None


def _probability(rng: random.Random) -> float | None:
    return rng.choice([None, NAN, 0.5, 0.0, 1.0] + [round(rng.random(), 2)] * 25)


def _generate_scoring_feed(rng: random.Random) -> list[tuple]:
    customer_ids = [None, 1, 1, 1, *range(2, 9)]
    return [
        (
            event_id,
            rng.choice(customer_ids),
            _random_timestamp(rng),
            datetime(2030, 2, 1),
            *row[1:-1],
        )
        for event_id, row in enumerate(customers(120, 0, 5, [*AREAS, "new"]))
    ]


def _generate_model_scores(ids: list[int], rng: random.Random) -> list[tuple]:
    splits = {
        customer_id: rng.choice(["train", "test", "test", "scoring", "Test"])
        for customer_id in ids
    }
    return [
        (customer_id, model, split, _probability(rng), _random_timestamp(rng))
        for customer_id, split in splits.items()
        for model in MODELS
    ]


def _generate_fold_scores(ids: list[int], rng: random.Random) -> list[tuple]:
    """Generate identical scores for each candidate, in both valid and out-of-range folds."""
    scores = [
        (customer_id, rng.randint(-1, 2), _probability(rng)) for customer_id in ids
    ]
    return [
        (candidate_id, *score) for candidate_id in (1, 2, 3, 4, 99) for score in scores
    ]


def _generate_round_margins(training: list[tuple], rng: random.Random) -> list[tuple]:
    """Generate random margins for each run, with one boosting round that separates the classes."""
    rows = []
    for run_name, best_round in {"early": 5, "Early": 30, "late": 70}.items():
        for index, (customer_id, *_, label) in enumerate(training):
            means = [
                4 * (label == 1 and round_no == best_round) for round_no in range(1, 71)
            ]
            margins = [
                rng.choice([None, NAN] + [round(rng.gauss(m, 1), 1)] * 30)
                for m in means
            ]
            rows.append(
                (
                    customer_id,
                    run_name,
                    index % 3,
                    rng.choice([None, [], margins[:9]] + [margins] * 12),
                )
            )
    return rows


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    training = customers(600, -2000, seed=1)
    training += [
        (2**63 - 1 - index, *row[1:]) for index, row in enumerate(training[:20])
    ]
    scoring = [*customers(80, 2000, 2, [*AREAS[2:], "new"]), training[0]]
    scored_ids = [row[0] for row in training[:150]] + [123456789]
    non_buyer_id = next(row[0] for row in training if row[-1] == 0)
    edge_case_scores = [
        (non_buyer_id, "one class", "test", 0.1, None),
        (4, "svm", "scoring", None, None),
    ]
    single_class_run = (non_buyer_id, "one class", 0, [0.1])
    return {
        "training_rows": training,
        "scoring_rows": [(*row[:-1], rng.choice([None, 0])) for row in scoring],
        "training_csv": enumerate_file_lines(generate_training_files()),
        "scoring_csv": [
            *enumerate_file_lines(generate_scoring_files()),
            ("no header.csv", 2, "1,2"),
        ],
        "scoring_feed": _add_duplicates(_generate_scoring_feed(rng), rng),
        "model_scores": _add_duplicates(
            [*_generate_model_scores(scored_ids, rng), *edge_case_scores], rng
        ),
        "search_candidates": [
            (1, "a", 2, "{}"),
            (2, "a", 2, "[]"),
            (3, "a", 4, "{}"),
            (4, "A", 0, "{}"),
            (5, "never ran", 3, "{}"),
        ],
        "fold_scores": _add_duplicates(_generate_fold_scores(scored_ids, rng), rng),
        "round_margins": _add_duplicates(
            [*_generate_round_margins(training[:60], rng), single_class_run], rng
        ),
        "stored_models": [
            ("logistic", "logistic", -3.03),
            ("Logistic", "logistic", 0.25),
            ("forest", "forest", 9.0),
            ("bare", "forest", 9.0),
            ("boosted", "boosted", -0.3),
            ("s.v`m", "svm", -1.01),
            ("other", "Forest", 0.0),
            ("", "svm", 1.0),
            ("ID", "svm", 0.0),
            ("vote_any", "boosted", 0.0),
        ],
        "model_weights": [
            ("logistic", "age", 0.06),
            ("logistic", "area_north", 1.0),
            ("logistic", "area_", -1.0),
            ("logistic", "area_new", 5.0),
            ("logistic", "Age", 5.0),
            ("logistic", "salary", 0.3),
            ("s.v`m", "usage", 0.4),
            ("s.v`m", "gender_M ", 2.0),
            ("s.v`m", "gender_isna", -1.0),
            ("forest", "age", 1.0),
            ("unknown", "age", 1.0),
        ],
        "model_trees": [
            ("forest", 0, 1, "age", 45.0, 0.4),
            ("forest", 0, 2, "area_North", 0.0, 0.2),
            ("forest", 0, 3, "usage", None, 0.8),
            ("forest", 0, 5, None, 1.0, 0.9),
            ("forest", 0, 6, None, None, 0.0),
            ("forest", 1, 2, None, None, 1.0),
            ("forest", 2, 1, "gone", -1.0, 0.1),
            ("forest", 2, 3, "gender_F", 1.0, 0.3),
            ("forest", 2, 6, "num_null", 0.0, 0.55),
            ("forest", 2, 13, None, None, 0.7),
            ("boosted", 0, 1, "area_new", 0.5, 0.1),
            ("boosted", 0, 2, "gender_f", -0.5, 0.2),
            ("boosted", 0, 5, "balance", 0.0, 0.4),
            ("boosted", 0, 10, None, None, -0.7),
            ("boosted", 1, 1, None, None, 0.05),
            ("logistic", 0, 1, None, None, 7.0),
        ],
    }

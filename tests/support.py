"""Result assertions and single-node reference implementations of the library's computations."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from buycast.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    CUSTOMER_SCHEMA,
    NULL_FLAG_COLUMNS,
    NUMERIC_COLUMNS,
)
from tests.made_up_tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        # Read through Arrow: DuckDB relies on Parquet statistics, which do not account for NaN.
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> list:
    exact_keys = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_keys + [
        f"{round(value, 6) + 0.0}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    assert [
        pair for pair in zip(actual, expected, strict=True) if not _is_close(*pair)
    ][:3] == []


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def load_customers(data_dir: str, table_name: str = "training_rows") -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").set_axis(
        CUSTOMER_SCHEMA.names, axis=1
    )
    return pdf.set_index("id").sort_index()


def filter_labelled(customers: pd.DataFrame) -> pd.DataFrame:
    return customers[customers.purchase.isin([0, 1])]


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("id").sort_index()


def read_csv_parts(directory: str) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part) for part in sorted(Path(directory).rglob("*.csv"))
    )


def features(rows: pd.DataFrame, train_rows: pd.DataFrame) -> pd.DataFrame:
    def impute_and_clip(pdf: pd.DataFrame) -> pd.DataFrame:
        imputed = pdf[list(NUMERIC_COLUMNS)].fillna(
            train_rows[list(NUMERIC_COLUMNS)].median().fillna(0)
        )
        return imputed.assign(salary=imputed.salary.clip(lower=1796))

    result = impute_and_clip(rows)
    train_imputed = impute_and_clip(train_rows)
    for name in ("balance", "salary"):
        result[name] = (result[name] - train_imputed[name].mean()) / (
            train_imputed[name].std(ddof=0) or 1
        )
    result["num_null"] = rows[list(ATTRIBUTES)].isna().sum(axis=1)
    for name in NULL_FLAG_COLUMNS:
        result[f"{name}_isna"] = rows[name].isna()
    for name in CATEGORICAL_COLUMNS:
        for level in sorted(train_rows[name].dropna().unique()):
            result[f"{name}_{level}"] = rows[name] == level
    return result.astype(float)


def stratified_folds(rows: pd.DataFrame, n_folds: int) -> pd.Series:
    folds = pd.Series(0, index=rows.index)
    for _, class_rows in rows.sort_index().groupby("purchase"):
        for fold, fold_ids in enumerate(
            np.array_split(class_rows.index.to_numpy(), n_folds)
        ):
            folds[fold_ids] = fold
    return folds


def add_intercept_column(matrix) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def predict_probabilities(matrix, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-add_intercept_column(matrix) @ weights))


def fit_ridge_logistic(
    matrix, labels, c: float = 1.0, class_weights=(1.0, 1.0)
) -> np.ndarray:
    design = add_intercept_column(matrix)
    labels = np.asarray(labels, int)
    sample_weights = c * np.take(class_weights, labels)
    ridge = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        p = predict_probabilities(matrix, weights)
        hessian = design.T * (sample_weights * p * (1 - p)) @ design + ridge
        gradient = design.T @ (sample_weights * (p - labels)) + ridge @ weights
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def compute_hinge_lower_bound(gram: np.ndarray, labels, c: float) -> float:
    """Return an SVM dual objective value, which is a lower bound on the primal objective."""
    sign = 2.0 * np.asarray(labels) - 1
    lower = np.minimum(0, c * sign)
    upper = np.maximum(0, c * sign)
    dual = np.zeros(len(sign))
    gradient = sign.copy()
    diagonal = np.diag(gram)
    for _ in range(200_000):
        i = np.where(dual < upper, gradient, -np.inf).argmax()
        violation = np.where(dual > lower, gradient[i] - gradient, 0).clip(min=0)
        if violation.max() < 1e-3:
            break
        curvature = np.maximum(diagonal[i] + diagonal - 2 * gram[i], 1e-9)
        j = (violation**2 / curvature).argmax()
        step = min(upper[i] - dual[i], dual[j] - lower[j], violation[j] / curvature[j])
        dual[i] += step
        dual[j] -= step
        gradient -= step * (gram[i] - gram[j])
    return sign @ dual - dual @ gram @ dual / 2


def auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    return (
        np.mean([np.sign(score - negatives).mean() for score in scores[labels == 1]])
        + 1
    ) / 2


def f1(labels, predictions) -> float:
    labels = np.asarray(labels) == 1
    predictions = np.asarray(predictions) == 1
    return 2 * (labels & predictions).sum() / max(labels.sum() + predictions.sum(), 1)

"""Naive reference implementations used to verify the library's results."""

import json
import math
import re
from datetime import date

import numpy as np
import pandas as pd

from candlemill.config import BAR_VALUE_COLUMNS, HORIZONS, PRICE_COLUMNS
from candlemill.operators.indicators import AVERAGE_LENGTHS


def compute_ema_and_macd(close: pd.Series) -> pd.DataFrame:
    """Compute exponential moving averages and MACD lines for one series, row by row."""

    def compute_ema(values: pd.Series, span: int) -> pd.Series:
        alpha = 2 / (span + 1)
        weight = 1.0
        ema = math.nan
        result = []
        for value in values:
            weight *= 1 - alpha
            if not math.isnan(value):
                ema = (
                    value
                    if math.isnan(ema)
                    else (weight * ema + alpha * value) / (weight + alpha)
                )
                weight = 1.0
            result.append(ema)
        return pd.Series(result, values.index)

    columns = {f"ema_{span}": compute_ema(close, span) for span in AVERAGE_LENGTHS}
    for horizon in HORIZONS:
        macd_line = columns[horizon.column("macd")] = compute_ema(
            close, horizon.macd.fast
        ) - compute_ema(close, horizon.macd.slow)
        columns[horizon.column("signal")] = compute_ema(macd_line, horizon.macd.signal)
    return pd.DataFrame(columns)


def decode(text: str | None) -> tuple:
    """Parse a message and return its outcome, followed by the bar fields if it is valid."""
    try:
        message = json.loads(text)
    except (TypeError, ValueError):
        message = None
    if not isinstance(message, dict):
        return ("malformed",)
    if not {"symbol", "date", *BAR_VALUE_COLUMNS} <= message.keys():
        return ("end_marker" if "end_of_data" in message else "missing_field",)
    try:
        trade_date = date(
            *map(
                int, re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", message["date"]).groups()
            )
        )
    except (AttributeError, TypeError, ValueError):
        return ("bad_date",)
    try:
        prices = [
            None if message[name] is None else float(str(message[name]))
            for name in PRICE_COLUMNS
        ]
        volume = None if message["volume"] is None else int(str(message["volume"]))
    except ValueError:
        return ("bad_value",)
    if not isinstance(message["symbol"], str) or not -(2**63) <= (volume or 0) < 2**63:
        return ("bad_value",)
    return (
        "valid",
        message["symbol"],
        trade_date,
        *(p if p is None or math.isfinite(p) else None for p in prices),
        volume,
    )


def auc(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = probabilities[labels == 1, None]
    negatives = probabilities[labels == 0]
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


def logistic_fit(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the intercept and slope."""
    design = np.column_stack([np.ones_like(x), x])
    weights = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design, design.T @ (labels - probs)
        )
    return weights


def forest_probability(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, max_depth: int = 5
) -> np.ndarray:
    """Fit a 100-tree random forest with exhaustive split search and predict probabilities for ``x_test``."""
    rng = np.random.default_rng(1)
    probability_sums = np.zeros(len(x_test))

    def grow_tree(
        train_idx: np.ndarray, test_idx: np.ndarray, remaining_depth: int
    ) -> None:
        splits = []
        for feature in rng.permutation(x_train.shape[1])[
            : math.isqrt(x_train.shape[1]) if remaining_depth else 0
        ]:
            sorted_idx = train_idx[np.argsort(x_train[train_idx, feature])]
            values = x_train[sorted_idx, feature]
            cum_positives = np.cumsum(y_train[sorted_idx])
            n_left = np.arange(1, len(train_idx))
            purity = (
                cum_positives[:-1] ** 2 / n_left
                + (cum_positives[-1] - cum_positives[:-1]) ** 2 / n_left[::-1]
            )
            candidate_idx = np.flatnonzero(values[:-1] < values[1:])
            if len(candidate_idx):
                best_idx = candidate_idx[np.argmax(purity[candidate_idx])]
                splits.append((purity[best_idx], feature, values[best_idx]))
        if not splits:
            probability_sums[test_idx] += y_train[train_idx].mean()
            return
        _, feature, threshold = max(splits)
        for compare in (np.less_equal, np.greater):
            grow_tree(
                train_idx[compare(x_train[train_idx, feature], threshold)],
                test_idx[compare(x_test[test_idx, feature], threshold)],
                remaining_depth - 1,
            )

    for _ in range(100):
        grow_tree(
            rng.integers(len(x_train), size=len(x_train)),
            np.arange(len(x_test)),
            max_depth,
        )
    return probability_sums / 100

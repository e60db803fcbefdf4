"""Naive single-machine reference implementations for logic that cannot be expressed in SQL."""

import math
import re
from typing import NamedTuple

import numpy as np

from tabrisk.functions.cells import NULL_MARKERS
from tabrisk.sellers import FEATURES, FILE_LAYOUT
from tests.support import read_table_rows


def null_if_missing(cell: str | None) -> str | None:
    return None if cell in NULL_MARKERS else cell


def number(cell: str | None) -> float | None:
    text = (cell or "").strip()
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def whole_number(cell: str | None) -> int | None:
    text = (cell or "").strip()
    return (
        int(text)
        if re.fullmatch(r"[+-]?\d+", text, re.ASCII) and -(2**63) <= int(text) < 2**63
        else None
    )


def tokenize(text: str, sep: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text character by character. Return the records and whether a quote was left unclosed."""
    records = []
    record = []
    cell = ""
    state = "start"
    i = 0
    while i < len(text):
        char, pair = text[i], text[i : i + 2]
        if state == "quoted":
            if char != '"' or pair == '""':
                cell += char
                i += char == '"'
            else:
                state = "plain"
        elif char == "\n" or pair == "\r\n":
            if record or state != "start":
                records.append([*record, cell])
            record, cell, state = [], "", "start"
            i += char == "\r"
        elif char == sep:
            record, cell, state = [*record, cell], "", "start"
        elif char == '"' and state == "start":
            state = "quoted"
        else:
            cell, state = cell + char, "plain"
        i += 1
    if record or state != "start":
        records.append([*record, cell])
    return records, state == "quoted"


class ParsedFile(NamedTuple):
    status: str
    encoding: str | None = None
    separator: str | None = None
    header: list[str] | None = None
    records: list[list[str | None]] = []

    def declared(self) -> list[tuple]:
        """Return each record's number and twelve survey answers, in ``FILE_LAYOUT`` column order."""
        header_columns = [FILE_LAYOUT.headers.get(name) for name in self.header or []]
        projected_records = [
            [
                (
                    null_if_missing(record[header_columns.index(column)])
                    if column in header_columns
                    else None
                )
                for column in FILE_LAYOUT.columns
            ]
            for record in self.records
        ]
        return [(whole_number(n), *answers) for n, *answers in projected_records]


def read_file(name: str, content: bytes, drop_long_records: bool = False) -> ParsedFile:
    if not name.endswith(".csv"):
        return ParsedFile("skipped")
    try:
        text, encoding = content.decode("utf-8-sig"), (
            "utf-8-sig" if content.startswith(b"\xef\xbb\xbf") else "utf-8"
        )
    except UnicodeDecodeError:
        text, encoding = content.decode("latin1"), "latin1"

    candidates = []
    for separator, sep in {"comma": ",", "semicolon": ";", "tab": "\t"}.items():
        records, has_unclosed_quote = tokenize(text, sep)
        header = [
            cell.strip().upper().replace(" ", "_") for cell in (records or [[]])[0]
        ]
        candidates.append(
            (
                sum(cell in FILE_LAYOUT.headers for cell in header),
                separator,
                header,
                records[1:],
                has_unclosed_quote,
            )
        )
    n_known_headers, separator, header, records, has_unclosed_quote = max(
        candidates, key=lambda candidate: candidate[0]
    )
    if not n_known_headers:
        return ParsedFile("no_header", encoding)
    valid_records = [
        record + [None] * (len(header) - len(record))
        for record in records
        if len(record) <= len(header)
    ]
    if has_unclosed_quote or (
        len(valid_records) < len(records) and not drop_long_records
    ):
        return ParsedFile(
            "open_quote" if has_unclosed_quote else "long_record",
            encoding,
            separator,
            header,
        )
    return ParsedFile("ok", encoding, separator, header, valid_records)


def read_files(data_dir: str) -> list[tuple[dict, ParsedFile]]:
    return [
        (row, read_file(row["file_name"], row["content"]))
        for row in read_table_rows(data_dir, "survey_files")
    ]


def ingested_rows(data_dir: str) -> list[tuple]:
    return [
        (row["file_id"], row["municipio_id"], record_no, *record)
        for row, file in read_files(data_dir)
        for record_no, record in enumerate(file.declared(), 1)
    ]


class Cases(NamedTuple):
    ids: list[int]
    towns: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    def in_order(self, rows, column: str) -> np.ndarray:
        """Return one column of a job's output, aligned with ``ids`` by ``case_id``."""
        by_id = {row.case_id: row[column] for row in rows}
        assert len(by_id) == len(rows) == len(self.ids)
        return np.array([by_id[case_id] for case_id in self.ids])


def load_encoded_cases(
    data_dir: str, label: str = "nivel", levels: tuple[str, ...] = ("Alto", "Bajo")
) -> Cases:
    rows = [
        row
        for row in read_table_rows(data_dir, "reviewed_cases")
        if row[label] in levels
    ]
    columns = []
    for name in FEATURES.names:
        values = [row[name] for row in rows]
        if name in FEATURES.categories:
            categories = [
                "NAN" if value is None else value.strip().upper() for value in values
            ]
            columns.append(list(map(sorted(set(categories)).index, categories)))
        elif name == "edad":
            ages = np.array(values, dtype=float)
            ages[~np.isfinite(ages)] = np.median(ages[np.isfinite(ages)])
            columns.append((ages - ages.mean()) / (ages.std() or 1))
        else:
            columns.append([value or 0 for value in values])
    municipality_ids, labels = (
        np.array([row[name] for row in rows]) for name in ("municipio_id", label)
    )
    return Cases(
        [row["case_id"] for row in rows],
        municipality_ids,
        labels,
        np.array(columns, dtype=float).T,
    )


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with the diagonal set to infinity."""
    distances = np.sqrt(sum((column[:, None] - column) ** 2 for column in points.T))
    np.fill_diagonal(distances, np.inf)
    return distances


def _add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return logistic regression probabilities. The last element of ``weights`` is the intercept."""
    return np.exp(-np.logaddexp(0, -_add_intercept(x) @ weights))


def objective(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, c: float, penalty: str
) -> float:
    loss = np.logaddexp(0, np.where(y, -1, 1) * (_add_intercept(x) @ weights)).sum()
    return c * loss + (
        np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
    )


def optimality_gap(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, c: float, penalty: str
) -> float:
    """Return the largest first-order optimality violation. The objective is convex, so 0 implies a global optimum."""
    gradient = c * _add_intercept(x).T @ (probability(x, weights) - y)
    if penalty == "l2":
        return np.abs(gradient + weights).max()
    return np.where(
        weights == 0, np.abs(gradient) - 1, np.abs(gradient + np.sign(weights))
    ).max()


def fit_l2(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    inputs = _add_intercept(x)
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(80):
        p = probability(x, weights)
        hessian = c * (inputs.T * p * (1 - p)) @ inputs + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, c * inputs.T @ (p - y) + weights) / 2
    return weights


def fit_l1(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Fit L1 logistic regression by coordinate descent on successive quadratic approximations, until convergence."""
    inputs = _add_intercept(x)
    weights = np.zeros(x.shape[1] + 1)
    while optimality_gap(x, y, weights, c, "l1") > 1e-6 * c:
        p = probability(x, weights)
        gradient = c * inputs.T @ (p - y)
        hessian = c * (inputs.T * p * (1 - p)) @ inputs
        for i in list(np.flatnonzero(hessian.diagonal())) * 30:
            rho = hessian[i, i] * weights[i] - gradient[i]
            new_weight = np.sign(rho) * max(abs(rho) - 1, 0) / hessian[i, i]
            gradient += hessian[i] * (new_weight - weights[i])
            weights[i] = new_weight
    return weights


def auc(y: np.ndarray, scores: np.ndarray) -> float:
    return (np.sign(scores[y][:, None] - scores[~y]).mean() + 1) / 2


def weighted_f1(y: np.ndarray, predicted: np.ndarray) -> float:
    return sum(
        y_true.mean()
        * 2
        * (y_true & y_pred).sum()
        / max(y_true.sum() + y_pred.sum(), 1)
        for y_true, y_pred in ((y, predicted), (~y, ~predicted))
    )

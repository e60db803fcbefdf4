"""Helpers for building small test corpora. All texts, including the junk and insults, are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabrisk.frames import create_local_df
from tabrisk.llm.tables import SCHEMAS

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa é ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two  words",
    "no break spaces\x1c\x85 stay\x00inside",
    "😀 emoji 😀 İstanbul, STRASSE. ΣΟΦΟΣ é ́x",
    "crlf line\r\ncrlf line\r\ncrlf line",
    "x" * 70_000,
]
# Column names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc row key n size quality score label kept copies runs counts stratum position line symbol node rank cutoffs "
    "n_words component_id start length _slice _salt"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(draw: random.Random, n_words: int, per_line: int = 40) -> str:
    tokens = [
        "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + per_line]).capitalize() + "."
        for i in range(0, n_words, per_line)
    )


def junk(draw: random.Random, n_words: int) -> str:
    tokens = words(prose(draw, n_words))
    return draw.choice(
        [" | ".join(tokens), "### ".join(tokens), "!! ".join(tokens).upper()]
    )


def apply_random_edits(draw: random.Random, text: str, n_edits: int) -> str:
    tokens = words(text)
    for index in draw.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{draw.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts (ids start at 0) or ``(id, text[, language[, source]])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in tuples
    ]
    return create_local_df(spark, full_rows, SCHEMAS["documents"]).repartition(
        partitions
    )


def labels(spark: SparkSession, pairs) -> DataFrame:
    return create_local_df(spark, pairs, "doc_id BIGINT, label INT")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )

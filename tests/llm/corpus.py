"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowline.llm.tables import SCHEMAS
from tests.support import create_arrow_table, create_df

SYLLABLES = "ba ke mi no su ta re vo zu pe da fi go hu ja".split()
# Names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_value",
        "_counts",
        "_hits",
        "_digest",
        "_more",
        "_DOC",
        "_removed",
        "_grams",
        "_features",
    ),
    *(
        "doc",
        "key",
        "label",
        "line",
        "size",
        "hash",
        "count",
        "features",
        "prediction",
        "a.b",
    ),
)


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    """Generate `count` words of text, with ten words per sentence and forty per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def junk(count: int, seed: int) -> str:
    """Generate corrupted text, using `seed` to select the type of corruption."""
    corrupt = (
        lambda w: f"{w}###",
        lambda w: w.upper(),
        lambda w: f"{w}{len(w) * 1234}",
    )[seed % 3]
    return re.sub(r"\w+", lambda match: corrupt(match[0]), prose(count, seed))


def generate_labelled_texts(count: int) -> list[tuple[int, str, int]]:
    """Generate `(id, text, quality)` rows in which a quarter of the texts are corrupted."""
    return [
        (n, (prose if n % 4 else junk)(60 + n * 7 % 200, n), int(n % 4 > 0))
        for n in range(count)
    ]


def generate_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Generate null, empty and very long texts, null IDs, duplicate rows and a duplicate ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (None, None),
        (None, prose(70, "unnamed")),
        (9004, prose(80, "twice")),
        (9004, prose(80, "twice")),
        (9005, prose(60, "one id")),
        (9005, prose(60, "two texts")),
        (-(2**63), "Ünï\u00a0ÇODE 😀 \x00 İ ß\u2028\x1c# &"),
        (2**63 - 1, prose(long_text_words, "long")),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition `(doc_id, text)` DataFrame with `CONFLICTING_COLUMN_NAMES` added."""
    docs_df = create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return add_conflicting_columns(docs_df)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet, leaving any not given in `tables` empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)

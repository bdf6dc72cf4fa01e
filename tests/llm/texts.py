"""Small synthetic text corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from skyledger.schemas import LONG, STRING, schema
from skyledger.session import create_local_df

# Column names that the operators use internally, plus two that require quoting.
COLLIDING_COLUMN_NAMES = (
    "row",
    "doc_key",
    "row_no",
    "count",
    "kept",
    "ids",
    "dropped",
    "mentions",
    "a.b",
    "c d",
)


def random_text(seed: object, num_words: int = 60) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "\n\nÉcole İstanbul ΟΔΟΣ é ́x 😀 漢字 a b c d \x00 \x1c\x85\r\n",
    "don't 0 100,0.5 end...x a.'s <|endoftext|>b ' s",
    "x" * 5000,
    "again " * 300,
    random_text("long", 30_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts plus a duplicate row, a reused ID and rows with null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (3, random_text(1)),
        (None, random_text(2)),
        (None, None),
    ]


def documents(rows: Iterable[tuple], source: str | None = "site") -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``n_chars`` and ``COLLIDING_COLUMN_NAMES``."""
    records = ((*row, source)[:3] for row in rows)
    docs_df = create_local_df(
        SparkSession.active(), records, schema(doc_id=LONG, text=STRING, source=STRING)
    )
    colliding_columns = (lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
    return docs_df.select(
        "*", length("text").cast("long").alias("n_chars"), *colliding_columns
    ).repartition(2)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as deterministically sorted tuples for order-insensitive comparison."""
    return sorted(map(tuple, rows), key=repr)

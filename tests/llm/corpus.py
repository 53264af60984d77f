"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.definitions import build_sql_definition
from tests.compare import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "block component_id digest group_size held_out host ids keep_id kept label labels length"
    " measures n_words node offset payload piece quality row score size text_sha256 words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree",
    "one two three",
    "12 345 ... 6",
    "a a a a a a a a a a a a",
    "same line\nsame line\n\n\n \n \nsame line\r\nother",
    "no\xa0break wide\x85next\x1fsep zero\x00byte",
    "ÄÖÜ äöü İstanbul Kelvin ΟΔΥΣΣΕΥΣ é ́x 漢字かな 🙂🙂 \U0001e4d0",
    "#*$%&|<> it's THEY'RE <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "x" * 70 + " " + "x" * 69 + "y " + "x" * 70,
]


def make_random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, and duplicate texts and rows."""
    duplicate_text = " ".join(make_random_words(1, 40))
    return [
        *(
            (doc_id, text, "en", "a.example")
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (100, " ".join(make_random_words(2, 60_000)), "en", "b.example"),
        (101, duplicate_text, None, None),
        (102, duplicate_text, "de", "b.example"),
        (102, duplicate_text, "de", "b.example"),
        (-5, duplicate_text, "de", ""),
        (None, duplicate_text, "en", "b.example"),
        (None, None, None, None),
        (2**62, " ".join(make_random_words(3, 30)), "fr", "c.example"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, plus ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(Path(data_dir, f"{table_name}.parquet")), *columns
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def assert_matches_sql(result: DataFrame, query_name: str, **tables: pa.Table) -> None:
    with duckdb.connect() as conn:
        for table_name, table in tables.items():
            conn.register(table_name, table)
        expected = pa.table(
            conn.sql(build_sql_definition(query_name, ("outyears.llm",)))
        )
    assert result.columns == expected.column_names
    assert_same_rows(collect_rows(result), collect_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

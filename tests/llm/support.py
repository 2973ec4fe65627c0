"""Helpers for building small test corpora and the edge-case inputs that every operator must handle."""

import os
import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillworks.llm.queries import VOCABULARY_FILE
from tillworks.session import create_local_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "id row rank key size length start end kind count salt holder digest node label kept text_hash host path pattern "
    "verdict token content prediction score passage item_id sequence_id offset"
).split()


def add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES})


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return add_colliding_columns(
        create_local_dataframe(spark, rows, schema).coalesce(3)
    )


def pages(spark, rows) -> DataFrame:
    return documents(spark, rows, "page_id long, url string, html string")


def prose(seed, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with newly generated ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def query_duckdb(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.execute(sql).fetchall()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(
    text: str | None, end_id: int, vocabulary_file: str = VOCABULARY_FILE
) -> list[int]:
    return [
        *_tokenizer(vocabulary_file).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]

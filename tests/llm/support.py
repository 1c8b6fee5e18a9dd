"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerlens.llm.corpus import TABLE_SCHEMAS, WORD_PATTERN
from tests.support import make_arrow_table, make_df

_SYLLABLES = "ka lo mi ner sto bal ri fen du vor chi pa wen tul".split()
_FUNCTION_WORDS = "the of and to in is that for".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS ",
    "\nthree little words\r\n",
    "ÉCOLE école İstanbul ΟΔΟΣ é no break space\x1c\x85",
    "中文没有空格 😀😀 <|endoftext|> it's 1,234.5 \x00",
    "same line\nsame line\n\n\nsame line \nsame line",
    "a a a a a a a a",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words with random line breaks."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize()
        for _ in range(words // 10)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    clean_words = prose(seed, words).split()
    return [
        " ".join(word + "#$%&"[len(word) % 4] * 3 for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        "!! ".join(word.upper() for word in clean_words[:20] * (words // 20)),
        " ".join(word for word in clean_words[:4] for _ in range(words // 4)),
    ][seed % 4]


# Edge-case texts, a very long document, duplicate rows, a duplicate ID, and nulls in every column.
EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (-(2**63), prose(0, 60_000), None, "a"),
    *[(50, prose(50), "en", None)] * 3,
    (50, prose(51), "en", "b"),
    (None, prose(52), "en", "b"),
    (None, None),
]


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = """
        block bytes content count digest fingerprint first host ids kept key leader length lines
        matches n order origin position quality range row rows score shard site sites slot start
        text_hash votes windows words wrapper with.dot
    """
    return docs_df.withColumns({name: F.lit("extra") for name in column_names.split()})


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(WORD_PATTERN, text.encode().lower().decode() if lower else text)


def create_table_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    return make_df(spark, rows, StructType.fromDDL(TABLE_SCHEMAS[table_name]))


def write_corpus(data_dir: Path, files: int = 1, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = list(tables.get(name, []))
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            table = make_arrow_table(rows[part::files], StructType.fromDDL(schema))
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def read_sample_texts(data_dir: str) -> list[str]:
    return pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()


def query_documents(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return conn.sql(query).to_arrow_table()

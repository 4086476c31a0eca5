"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from graphdocs.workspace import small_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Edge cases for tokenization, case folding and offsets. U+212A is the Kelvin sign.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "Two WORDS",
    "... 12 345 !!!",
    "Ünï İstanbul Kelvin ſ ß ǅ",
    "no break space \x1c\x85 \x00 nul",
    "日本語のテキスト 🙂🙂 é",
    "it's we'LL  two   spaces \n\n end ",
]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefgh", max_word_length: int = 6
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, max_word_length)))
        for _ in range(n_words)
    )


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return small_table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as plain values for one column or tuples for several."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table.column(i + 1).to_pylist() for i in range(len(columns))]
    return values[0] if len(columns) == 1 else list(zip(*values, strict=True))


def column(data_dir: str, table: str, name: str) -> list:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").column(name).to_pylist()


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    for name, table in tables.items():
        pq.write_table(table.toArrow(), folder / f"{name}.parquet")
    return str(folder)

"""Helpers for building small test corpora. All texts, including malformed ones, are synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import query_duckdb

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = {
    "north": "th sk ing er wy ght ou ck str ea".split(),
    "south": "la mi ño co ra sa ve ló pa zi".split(),
    "east": "ка ло ми ст ов ны же ра пу ще".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "a",
    "Two words",
    "two\twords ",
    "12 345 !!!",
    "It's  DON'T we'll\n\n  next\r\nline",
    "é ́ ΟΔΟΣ İstanbul ß    x　 \u0085 y",
    "漢字かな交じり文" * 40,
    "🎵🎵 🎵\x00 \x1f �",
    "before<|endoftext|>after  <|startoftext|> <|endoftext|",
    "x" * 3000,
    "la " * 400,
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """_spare _SPARE_ id key row content digest salt mark winner count size position order
    turn arc number first lane identity label language terms ids score kept slot shard""".split()


def generate_text(seed, num_words=120, language="north"):
    rng = Random(f"{seed}/{language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def mutate_words(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents_table(rows):
    """Build an Arrow table from texts (with the index as `doc_id`) or tuples of leading columns."""
    tuples = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in tuples], DOCUMENT_SCHEMA
    )


def documents(spark, rows, num_partitions=3):
    return spark.createDataFrame(documents_table(rows)).repartition(num_partitions)


def with_clashing_columns(docs):
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def write_corpus(root, rows, **extra_tables):
    Path(root).mkdir(exist_ok=True)
    for name, table in {"documents": documents_table(rows), **extra_tables}.items():
        pq.write_table(table, Path(root) / f"{name}.parquet")
    return str(root)


def query_documents(root, sql):
    return query_duckdb(root, sql, ["documents"])

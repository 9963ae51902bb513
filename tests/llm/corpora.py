"""Small synthetic corpora and edge-case rows that every operator must handle."""

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate space-separated random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return null, blank, long, tied and duplicate ``(doc_id, text)`` rows (IDs 9000+ or null)."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f "),
        (9003, "one"),
        (9004, "ÉCOLE École İstanbul K 😀 a b \x00 nul\x1c 日本語"),
        (9005, random_text("long", 70_000)),
        (9006, "x" * 200_000),
        (9007, random_text("repeated", 30)),
        (9007, random_text("repeated", 30)),
        (9008, random_text("shared id", 30)),
        (9008, random_text("shared id, other text", 30)),
        (9009, random_text("tie", 30)),
        (9010, random_text("tie", 30)),
        (None, random_text("tie", 30)),
        (None, random_text("no id", 30)),
        (None, None),
    ]


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema; omitted trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Sequence], *extra_cols: str
) -> DataFrame:
    """Build a three-partition DataFrame from ``make_arrow_table``, plus extra string columns."""
    df = spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name]).repartition(
        3
    )
    return df.withColumns({col_name: F.lit("extra") for col_name in extra_cols})


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sha256(text: str) -> str:
    """Return the SHA-256 digest of ``text`` as lowercase hex."""
    return hashlib.sha256(text.encode()).hexdigest()

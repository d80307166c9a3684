"""Helpers for building small edge-case corpora. All texts are synthetic."""

import os
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.sources.tables import arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score size shard slot fingerprint component_id spans name label rank digest luck group "
    "segment bit weight count taken target ids row_id source_id _piece"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(seed: int, n_words: int, vocabulary: int = 3_000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, blanks, duplicate texts/rows/ids and a huge text."""
    shared_passage = generate_text(1, 60)
    base_text = generate_text(2, 400)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two  WORDS\n",
        "ΟΔΟΣ İstanbul ǅ ﬁn é straße no break wide \x1c\x85 \x00 😀👩‍👩‍👧 漢字",
        "It's 2024: <|endoftext|>we'll <|ENDOFTEXT|> see…!!</w>",
        base_text,
        base_text,
        base_text.upper().replace(" ", "\n"),
        base_text + " coda",
        f"{generate_text(3, 30)} {shared_passage} {generate_text(4, 30)}",
        f"{shared_passage}\t{generate_text(5, 25)}  {shared_passage}",
        "again " * 90,
        "x" * 20_000,
        generate_text(6, 40_000),
        *(generate_text(seed, 5 + seed % 70) for seed in range(10, 50)),
    ]
    rows = [(3 * index - 20, text) for index, text in enumerate(texts)]
    duplicate_id_rows = [(900, generate_text(7, 50))] * 3 + [
        (901, generate_text(8, 40)),
        (901, generate_text(9, 41)),
    ]
    return [
        *rows,
        *duplicate_id_rows,
        (None, shared_passage),
        (None, None),
        (2**62 + 1, base_text),
    ]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema)).repartition(
        3
    )


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text), with some null metadata and conflicting columns."""
    sources = ["web", "web", None, "books", "Émile", "web", "code"]
    rows = [
        (
            doc_id,
            text,
            None,
            sources[len(text or "") % len(sources)],
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    pa_table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*pa_table.to_pydict().values(), strict=True))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))

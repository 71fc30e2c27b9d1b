"""Small test corpora and related helpers. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "naïve\u00a0ÉTÉ   日本語 😀\x1c\x85 \x00",
    "a " * 40,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate `n_words` random alphabetic words, deterministically for a given seed."""
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioumnrst")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def make_docs_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the DDL columns in `extra_schema`, in at most three partitions."""
    schema = spark.createDataFrame(
        [], ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).schema
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema).coalesce(3)


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: DataFrame | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def has_efficient_native_plan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)

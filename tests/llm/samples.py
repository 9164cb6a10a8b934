"""Small test corpora and related helpers. All texts are synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.session import create_small_df

SYLLABLES = {
    "ka": "ka ki ku ko ta ti tu to na ni nu no ma mi mu mo ra ri ru ro".split(),
    "sch": "sch ung ein keit ach ber ver lich zug heit pf tz ä ü ei ch er en st".split(),
    "ость": "про ст ость ни ка во же ло де ть ры мо за бы ще чи ая ое".split(),
}


def prose(num_words: int, seed: int, language: str = "ka") -> str:
    """Generate text in a synthetic language, with about twelve words per line."""
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "  two\twords\n"),
    (6, "ÄÖ İ ß non breaking \x1c \x85 🚚 <a|b> #1 100% $5 & *"),
    (7, prose(60, 1)),
    (7, prose(60, 1)),
    (7, prose(60, 2)),
    (None, prose(60, 3)),
    (None, prose(60, 1)),
    (None, None),
    (-(2**63), prose(60, 1).upper()),
    (2**63 - 1, prose(70_000, 4)),
    (8, "same line\nsame line\n\n \n \nsame line\r\nsame line"),
    (9, "a b c d e f " * 3 + "g h"),
]


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names to ``df``, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name here"], F.lit("clash")))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, in a null-safe sort order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list:
    """Sort rows by ``repr``, the order used by ``collect_sorted_tuples``."""
    return sorted(rows, key=repr)


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir``, sorting rows like ``collect_sorted_tuples``."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return sort_rows(conn.sql(sql).fetchall())

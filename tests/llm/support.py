"""Helpers for building small test corpora. All text, names and numbers are synthetic."""

import random

import duckdb

from bookmill.sql import load_sql
from tests.support import assert_same_rows

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "ein ung ver ge sch keit zu pf ä ü".split(),
    "fr": "eau que ai ou ier é è ç tre oi".split(),
    "es": "ción ado os ue ll ñ ez rr ja í".split(),
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "text_hash words count bucket offset number position decision copy copies score group kept rate".split()


def generate_text(seed, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(f"{seed}")
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]).capitalize() + "."
        for start in range(0, num_words, 15)
    )


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding columns with conflicting names."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "odd.name"))
    )


def assert_matches_sql(df, data_dir: str, query_name: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql(query_name)).to_arrow_table()
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)

"""Helpers for applying Python functions to document text in Spark, plus shared shingling and hashing utilities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from bookmill.llm.documents import DOCUMENT_KEY, select_key_and_text

# Use the same seed as Spark's xxhash64 so that hashes match between Python and the JVM.
SEED = 42


def map_texts(
    docs: DataFrame, func: Callable[[bytes], object], result_ddl: str
) -> DataFrame:
    """Apply `func` to each row's full UTF-8 text, returning the document key and the column defined by `result_ddl`."""
    texts = select_key_and_text(docs).select(*DOCUMENT_KEY, col("text").cast("binary"))
    schema = StructType(
        [*texts.select(*DOCUMENT_KEY).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(
                [func(text.as_py()) for text in batch["text"]], arrow_schema.types[-1]
            )
            yield pa.record_batch(
                [*batch.select(DOCUMENT_KEY).columns, values], schema=arrow_schema
            )

    return texts.mapInArrow(apply, schema)


def apply_text_udf(func: Callable[[bytes], object], return_type: pa.DataType) -> Column:
    """Apply `func` to the full UTF-8 `text` as an Arrow UDF, treating null as empty. Other columns stay in the JVM."""

    @arrow_udf(from_arrow_type(return_type))
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return apply(expr("binary(ifnull(text, ''))"))


def shingles(words: Sequence[bytes], width: int) -> Iterable[bytes]:
    """Return all space-joined shingles of `width` words, including duplicates. Empty if there are too few words."""
    return map(b" ".join, zip(*(islice(words, start, None) for start in range(width))))


def hashes(texts: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text."""
    return np.fromiter(map(xxhash.xxh64_intdigest, texts, repeat(SEED)), "<u8")

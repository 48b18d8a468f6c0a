"""Add computed columns to a DataFrame of documents. Columns with the same name are replaced; others pass through."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from waveloom.llm.arrays import lengths_to_offsets, find_run_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text processing uses many times the input size in memory, so Spark's batches are processed in smaller slices.
_SLICE_BYTES = 512 << 10


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns. It is evaluated once per row, even if downstream filters use them."""
    temp_col = make_temp_column_name()
    struct_df = df.select("*", explode(array(struct_col)).alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``target_bytes`` of text. A longer text is never split."""
    # Add a fixed per-row overhead so that slices of empty texts are bounded too.
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    )[:-1]
    boundaries = find_run_offsets(byte_offsets // target_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def map_text_slices(
    df: DataFrame,
    text_col: str,
    schema: str,
    func: Callable[[pa.Array], list[pa.Array | np.ndarray]],
) -> DataFrame:
    """Apply ``func`` to each slice of texts and add its results as the columns in ``schema``."""
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, _SLICE_BYTES):
                yield pa.StructArray.from_arrays(
                    func(texts[row_slice]), names=output_schema.names
                )

    return with_struct_fields(
        df,
        process_batches(
            make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))
        ),
    )


def map_texts(
    df: DataFrame, text_col: str, schema: str, func: Callable[[str], tuple]
) -> DataFrame:
    """Apply ``func`` to each text and add its results as the columns in ``schema``.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """
    row_type = to_arrow_type(StructType.fromDDL(schema))
    return map_text_slices(
        df,
        text_col,
        schema,
        lambda texts: pa.array(
            map(func, texts.to_pylist()), row_type, size=len(texts)
        ).flatten(),
    )

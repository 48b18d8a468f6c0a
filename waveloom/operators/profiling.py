"""Profile an archive's fields. Cells are grouped by numeric field ID and partially aggregated before any shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    percentile_approx,
    when,
)

from waveloom.functions.cells import missing_reason
from waveloom.runtime.bounded import create_metadata_df
from waveloom.runtime.evaluation import small_tasks
from waveloom.runtime.storage import stage
from waveloom.sources.archive import Archive
from waveloom.sources.cell_rows import extract_raw_cells, with_decoded_values
from waveloom.sources.layouts import Field
from waveloom.sources.manifest import DataFile

FieldsByFile = Mapping[DataFile, Sequence[Field]]


def all_fields(files: Iterable[DataFile]) -> FieldsByFile:
    return {file: file.fields for file in files}


def numeric_fields(files: Iterable[DataFile]) -> FieldsByFile:
    return {
        file: [field for field in file.fields if not field.is_text] for file in files
    }


def read_raw_cells(archive: Archive, fields: FieldsByFile) -> DataFrame:
    """Read the undecoded cells of ``fields``, omitting the ID columns of their lines."""
    return extract_raw_cells(
        archive.lines(file for file, file_fields in fields.items() if file_fields),
        fields,
        ids=False,
    )


def _cells(archive: Archive, fields: FieldsByFile) -> DataFrame:
    return with_decoded_values(read_raw_cells(archive, fields))


def _with_field_names(
    summary_df: DataFrame, fields: FieldsByFile, how: str
) -> DataFrame:
    """Replace ``field_id`` with ``survey_year``, ``stem`` and ``field_name``."""
    indexed_fields = enumerate(
        (file, field) for file, file_fields in fields.items() for field in file_fields
    )
    names_df = create_metadata_df(
        summary_df.sparkSession,
        [
            {
                "field_id": field_id,
                "survey_year": file.year.year,
                "stem": file.stem,
                "field_name": field.name,
            }
            for field_id, (file, field) in indexed_fields
        ],
        "field_id int, survey_year int, stem string, field_name string",
    )
    return names_df.join(summary_df, "field_id", how).drop("field_id")


def with_line_counts(df: DataFrame, archive: Archive, path_col: str) -> DataFrame:
    """Add ``line_count``, the number of lines in the file referenced by ``path_col``."""
    counts_df = (
        archive.lines()
        .groupBy(col("file_path").alias(path_col))
        .agg(count("*").alias("line_count"))
    )
    return df.join(counts_df, path_col, "left").select(
        *df.columns, coalesce("line_count", lit(0)).alias("line_count")
    )


def answer_counts(archive: Archive, fields: FieldsByFile) -> DataFrame:
    """Return one row per field with ``answers``, the number of cells that decode to a value."""
    counts_df = (
        _cells(archive, fields)
        .groupBy("field_id")
        .agg(count_if("answered").alias("answers"))
    )
    return _with_field_names(counts_df, fields, "left").fillna(0, "answers")


def profile_fields(archive: Archive, fields: FieldsByFile) -> DataFrame:
    """Compute blank, malformed, valid and distinct counts per field, plus min, max and mean for numeric fields.

    Most answers have low cardinality, so cells are pre-aggregated and each distinct raw value is decoded only once.
    IDs and amounts have high cardinality, so a task's aggregation state grows with its input. Larger inputs therefore
    use more tasks rather than larger ones.
    """
    raw_counts_df = (
        read_raw_cells(archive, fields)
        .groupBy("field_id", "is_text", "raw")
        .agg(count("*").alias("cells"))
    )
    cell_count = col("cells")
    num_value = col("num_value")
    value_counts_df = (
        with_decoded_values(raw_counts_df)
        .groupBy(
            "field_id",
            "answered",
            "malformed",
            num_value,
            when(col("is_text"), col("cell")),
        )
        .agg(F.sum(cell_count).alias("cells"))
    )
    is_answered = col("answered")
    is_malformed = col("malformed")
    count_exprs = {
        "blank_count": F.sum(when(~is_answered & ~is_malformed, cell_count)),
        "malformed_count": F.sum(when(is_malformed, cell_count)),
        "value_count": F.sum(when(is_answered, cell_count)),
        "distinct_count": count_if(is_answered),
    }
    profile_df = value_counts_df.groupBy("field_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(num_value).alias("min_value"),
        F.max(num_value).alias("max_value"),
        (F.sum(num_value * cell_count) / count_exprs["value_count"]).alias(
            "mean_value"
        ),
    )
    with small_tasks(archive.spark):
        num_partitions = archive.lines(fields).rdd.getNumPartitions()
    with small_tasks(archive.spark, num_partitions):
        profile_df = stage(profile_df, "profile")
    return _with_field_names(profile_df, fields, "left").fillna(0, list(count_exprs))


def field_quantiles(
    archive: Archive,
    fields: FieldsByFile,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute approximate quantiles for each non-empty numeric field, excluding refused and unknown codes."""
    num_value = col("num_value")
    answers_df = _cells(archive, fields).select(
        "field_id",
        when(isnull(missing_reason(num_value, col("width"))), num_value).alias("value"),
    )
    quantiles_df = answers_df.groupBy("field_id").agg(
        count("value").alias("value_count"),
        percentile_approx("value", list(quantiles.values()), int(1 / rank_error)).alias(
            "estimates"
        ),
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    summary_df = quantiles_df.filter(col("value_count") > 0).select(
        "field_id", "value_count", *quantile_cols
    )
    return _with_field_names(summary_df, fields, "inner")


def frequent_values(
    archive: Archive, fields: FieldsByFile, min_support: float, tolerance: float
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support``, using a fixed-size sketch per numeric field.

    Values with a relative frequency below ``min_support - tolerance`` are never reported.
    """
    threshold = min_support - tolerance / 2
    # The sketch's error is at most 3.5 / max_tracked of all cells; this sizing keeps it well under half the tolerance.
    top_k = int(1 / (min_support - tolerance)) + 1
    max_tracked = int(10 / tolerance)
    top_k_df = (
        _cells(archive, fields)
        .groupBy("field_id")
        .agg(
            count("num_value").alias("value_count"),
            F.expr(
                f"approx_top_k(num_value + 0d, {top_k}, {max_tracked}) FILTER (WHERE num_value IS NOT NULL) AS top"
            ),
        )
    )
    frequent_df = (
        top_k_df.select("field_id", "value_count", inline("top"))
        .filter(col("count") >= threshold * col("value_count"))
        .select(
            "field_id",
            col("item").alias("value"),
            "value_count",
            col("count").alias("estimate"),
        )
    )
    return _with_field_names(frequent_df, fields, "inner")

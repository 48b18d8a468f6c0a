"""Replace stored codes with value labels from a lookup table of ``feature``, ``label_code`` and ``label_text``."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from waveloom.functions.values import format_as_string, apply_value_label
from waveloom.runtime.bounded import collect_metadata, materialize_lookup


def join_label(
    df: DataFrame, labels: DataFrame, feature: Column, code_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the label for each row's feature and code, falling back to the code as a string."""
    label_lookup = labels.select(
        col("feature").alias("_feature"),
        col("label_code").cast("string").alias("_digits"),
        "label_text",
    )
    keyed_df = df.withColumns(
        {
            "_feature": feature,
            "_digits": format_as_string(col(code_col), df.schema[code_col].dataType),
        }
    )
    return (
        keyed_df.join(materialize_lookup(label_lookup), ["_feature", "_digits"], "left")
        .withColumn(output_col, coalesce("label_text", "_digits"))
        .select(*dict.fromkeys([*df.columns, output_col]))
    )


def labelled_features(labels: DataFrame) -> set[str]:
    """Return the features that have at least one label."""
    return {
        row.feature
        for row in collect_metadata(
            labels.select("feature").distinct(), "labelled features"
        )
    }


def apply_value_labels(
    df: DataFrame, labels: DataFrame | None, feature_by_column: Mapping[str, str]
) -> DataFrame:
    """Apply value labels to the columns in ``feature_by_column``. All become strings, even those with no labels."""
    labels_by_feature: dict[str, dict[int, str]] = defaultdict(dict)
    if labels is not None and feature_by_column:
        for label in collect_metadata(
            labels.filter(col("feature").isin(*set(feature_by_column.values()))),
            "value labels",
        ):
            labels_by_feature[label.feature][label.label_code] = label.label_text
    return df.withColumns(
        {
            name: apply_value_label(
                col(name), df.schema[name].dataType, labels_by_feature[feature]
            )
            for name, feature in feature_by_column.items()
        }
    )

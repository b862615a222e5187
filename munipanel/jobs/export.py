"""CSV extracts of a feature table, for analysis outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from munipanel.functions.keys import MONTH_KEY
from munipanel.operators.frames import create_empty_df
from munipanel.operators.ranking import top_n_rows
from munipanel.plans import features
from munipanel.sources.csv import export_csv, read_csv


def export_features(df: DataFrame, path: str, max_rows: int = 0) -> str | None:
    """Export the feature columns of the first ``max_rows`` rows by key; 0 means all rows.

    Replaces the previous export in ``path``. Returns the export path, or None if ``df`` is empty.
    """
    if max_rows < 0:
        raise ValueError(f"max_rows can't be negative: {max_rows}")
    features_df = df.select(*features.COLUMNS)
    return export_csv(
        top_n_rows(features_df, MONTH_KEY, max_rows) if max_rows else features_df, path
    )


def read_export(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the output of ``export_features`` using the feature table schema."""
    if path is None:
        return create_empty_df(spark, StructType.fromDDL(features.SCHEMA))
    # Municipality codes are never null, so an empty field in that column is an empty string.
    return read_csv(spark, path, features.SCHEMA, files="*.csv").fillna(
        {"id_municipio": ""}
    )

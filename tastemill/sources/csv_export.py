"""Ratings as CSV: a folder of files that each begin with the header ``user_id,product_id,rating``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from tastemill.schemas import RATING_COLUMNS
from tastemill.sources import filesystem


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Write the ratings, overwriting any previous export. Every rating has a decimal point and round-trips exactly."""
    filesystem.get_overwrite_writer(ratings.select(RATING_COLUMNS), path).csv(
        path, header=True
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read trusted CSV files with a common header that must match ``schema``. The schema is inferred if omitted."""
    filesystem.require_input(spark, path)
    return spark.read.csv(
        path, schema, header=True, inferSchema=schema is None, enforceSchema=False
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type category, row count and distinct count."""
    column_stats = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(_classify_data_type(field.dataType)).alias("inferred_kind"),
            F.count("*").alias("n_rows"),
            F.count_distinct(field.name).alias("n_distinct"),
        )
        for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return "decimal" if isinstance(data_type, FractionalType) else "text"

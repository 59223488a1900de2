"""Readers for the shop's Parquet tables in a data directory. Each table may be a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from tastemill import schemas
from tastemill.operators.model import FactorModel

TABLES = {
    "reviews": schemas.REVIEWS_SCHEMA,
    "review_lines": schemas.LINES_SCHEMA,
    "rating_lines": schemas.LINES_SCHEMA,
    "interactions": schemas.INTERACTIONS_SCHEMA,
    "user_factors": schemas.FACTORS_SCHEMA,
    "item_factors": schemas.FACTORS_SCHEMA,
    "stored_docs": schemas.STORED_DOCUMENTS_SCHEMA,
    "export_lines": schemas.LINES_SCHEMA,
    "lookups": schemas.LOOKUPS_SCHEMA,
    "rating_feed": f"{schemas.INTERACTIONS_SCHEMA}, delivery_no bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return FactorModel.of(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "item_factors"),
    )

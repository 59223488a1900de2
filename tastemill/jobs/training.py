"""Training job: read ratings CSV files, compute the holdout error, save the model and export JSON recommendations."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import rating_csv
from tastemill.operators.als import AlsSettings
from tastemill.operators.recommend import build_recommendation_documents
from tastemill.operators.training import train_with_holdout
from tastemill.schemas import RATING_COLUMNS
from tastemill.sources import filesystem
from tastemill.sources.json_export import require_layout, write_export
from tastemill.sources.lines import read_lines, scan_lines
from tastemill.sources.model_store import save_model
from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive, require_test_ratio

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    als: AlsSettings = AlsSettings()
    test_ratio: float = 0.2
    top_n: int = 5
    layout: str = "array"

    def __post_init__(self) -> None:
        require_test_ratio(self.test_ratio)
        require_positive("top_n", self.top_n)
        require_layout(self.layout)


class TrainingResult(NamedTuple):
    n_users: int
    holdout_rmse: float | None


def run_training(
    spark: SparkSession,
    input_path: str,
    export_path: str,
    model_path: str | None,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingResult:
    """Evaluate on a holdout set, refit on all ratings and export each user's top unrated products.

    The refitted model is saved unless ``model_path`` is None.
    """
    ratings = load_ratings(spark, input_path)
    trained = train_with_holdout(ratings, settings.als, settings.test_ratio)
    if model_path is not None:
        save_model(trained.model, model_path)
        log.info("Saved the model to %s", model_path)
    documents = build_recommendation_documents(trained.model, ratings, settings.top_n)
    return TrainingResult(
        write_export(documents, export_path, settings.layout), trained.holdout_rmse
    )


def load_ratings(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Load ratings from untrusted CSV files, dropping invalid rows and averaging duplicate user-product pairs.

    Files missing a required column are skipped with a warning. The job fails instead if ``strict`` is set or every
    file is rejected. It also fails if the path does not exist or no valid rows remain.
    """
    lines = scan_lines(spark, path)
    headers = materialize(rating_csv.parse_headers(lines))
    _report_rejected_files(headers, strict)
    aggregated = materialize(
        rating_csv.aggregate_pairs(
            rating_csv.cast_and_validate_fields(
                rating_csv.extract_text_fields(lines, headers)
            )
        )
    )
    counts = rating_csv.line_funnel(aggregated).first()
    log.info("Rows read: %d, valid: %d, after averaging: %d", *counts)
    if counts.n_valid == 0:
        raise ValueError(f"No valid rating in {path}")
    return aggregated.filter("user_id IS NOT NULL").select(RATING_COLUMNS)


def quarantine_ratings(
    spark: SparkSession, input_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return the lines that ``load_ratings`` would drop, with their raw text and rejection reason."""
    lines = read_lines(spark, input_path)
    validated = rating_csv.cast_and_validate_fields(
        rating_csv.extract_text_fields(lines, rating_csv.parse_headers(lines))
    )
    rejected = rating_csv.rejected_lines(validated)
    filesystem.get_overwrite_writer(rejected, quarantine_path).parquet(quarantine_path)
    return spark.read.schema(rejected.schema).parquet(quarantine_path)


def _report_rejected_files(headers: DataFrame, strict: bool) -> None:
    # Safe to collect: at most eight rows, one per combination of missing columns.
    by_missing_columns = headers.groupBy("missing_columns")
    groups = by_missing_columns.agg(
        F.count("*").alias("n"), F.min("file_name").alias("first")
    ).collect()
    errors = sorted(
        f"Refused {group.n} file(s), such as {group.first}, for missing columns: {', '.join(group.missing_columns)}"
        for group in groups
        if group.missing_columns
    )
    if errors and (strict or len(errors) == len(groups)):
        raise ValueError("; ".join(errors))
    for error in errors:
        log.warning(error)

"""End-to-end batch pipeline: clean, train, generate and load in one work directory.

Each stage reads only upstream outputs, overwrites only its own outputs, and writes a completion marker when it
finishes. An interrupted run resumes from the first stage without a marker for the same input and settings.
"""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.cleaning import (
    CleaningOutputs,
    CleaningSettings,
    dictionary_table,
    run_cleaning,
)
from tastemill.jobs.publishing import LoadOptions, load_export, serving_table
from tastemill.jobs.training import TrainingSettings
from tastemill.operators.dictionaries import decode_documents
from tastemill.operators.documents import PUBLIC_COLUMNS
from tastemill.operators.ratings import ratings_matrix, valid_ratings
from tastemill.operators.recommend import build_recommendation_documents
from tastemill.operators.training import train_with_holdout
from tastemill.schemas import ENCODED_RATINGS_SCHEMA, PAIR_COLUMNS
from tastemill.sources import filesystem
from tastemill.sources.csv_export import read_csv
from tastemill.sources.json_export import write_export
from tastemill.sources.model_store import load_model, save_model
from tastemill.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


class FullPipeline:
    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        work_dir: str,
        cleaning: CleaningSettings = CleaningSettings(),
        training: TrainingSettings = TrainingSettings(),
        generated_at: date | None = None,
    ):
        self.spark = spark
        self.input_path = input_path
        self.work_dir = work_dir
        self.cleaning = cleaning
        self.training = training
        self.generated_at = generated_at
        self.clean_dir = f"{work_dir}/clean"
        self.cleaned = CleaningOutputs(self.clean_dir)
        self.model_path = f"{work_dir}/model"
        self.export_path = f"{work_dir}/recommendations.{'json' if training.layout == 'array' else 'jsonl'}"
        self.serving_path = f"{work_dir}/serving"

    def run(self) -> dict:
        """Run the incomplete stages in order, and return the combined metrics of all stages."""
        filesystem.require_input(self.spark, self.input_path)
        source = {
            "input": self.input_path,
            "files": filesystem.fingerprint(self.spark, self.input_path),
        }
        stages = [
            ("clean", self.clean, source | asdict(self.cleaning)),
            (
                "train",
                self.train,
                asdict(self.training.als) | {"test_ratio": self.training.test_ratio},
            ),
            (
                "generate",
                self.generate,
                {"top_n": self.training.top_n, "layout": self.training.layout},
            ),
            ("load", self.load, {"generated_at": str(self.generated_at)}),
        ]
        metrics, upstream_attempt_id = {}, None
        for name, stage, settings in stages:
            # Including the upstream attempt id forces a stage to rerun whenever an earlier stage has rerun.
            marker = self._run_once(
                name, stage, settings | {"after": upstream_attempt_id}
            )
            metrics = metrics | marker["figures"]
            upstream_attempt_id = marker["attempt"]
        return metrics

    def clean(self) -> dict:
        run_cleaning(self.spark, self.input_path, self.clean_dir, self.cleaning)
        return {}

    def train(self) -> dict:
        # Validate again because a cleaned rating can overflow the model's float type.
        ratings = materialize(valid_ratings(ratings_matrix(self._ratings())))
        # Fit sequentially so that the holdout error is reported before the expensive final fit starts.
        result = train_with_holdout(
            ratings, self.training.als, self.training.test_ratio, parallelism=1
        )
        save_model(result.model, self.model_path)
        return {
            "n_train": result.n_train,
            "n_test": result.n_test,
            "holdout_rmse": result.holdout_rmse,
        }

    def generate(self) -> dict:
        rated_pairs = self._ratings().select(PAIR_COLUMNS).distinct()
        documents = build_recommendation_documents(
            load_model(self.spark, self.model_path), rated_pairs, self.training.top_n
        )
        return {
            "n_users": write_export(documents, self.export_path, self.training.layout)
        }

    def load(self) -> dict:
        filesystem.require_input(self.spark, self.export_path)
        options = LoadOptions(self.training.layout, self.generated_at)
        load_export(
            self.spark,
            self.export_path,
            self.serving_path,
            f"{self.work_dir}/rejected_documents",
            options,
        )
        return {}

    def served_with_raw_ids(self) -> DataFrame:
        """Return the serving table's documents with raw source ids alongside the encoded integer ids."""
        documents = (
            serving_table(self.spark, self.serving_path).read().select(PUBLIC_COLUMNS)
        )
        return decode_documents(
            documents, dictionary_table(self.spark, self.cleaned.dictionaries).read()
        )

    def _ratings(self) -> DataFrame:
        return read_csv(self.spark, self.cleaned.ratings, ENCODED_RATINGS_SCHEMA)

    def _run_once(self, name: str, stage: Callable[[], dict], settings: dict) -> dict:
        path = f"{self.work_dir}/receipts/{name}.json"
        marker = self._read_receipt(path)
        if marker.get("settings") == settings:
            log.info("Stage %s is done already", name)
            return marker
        log.info("Running stage %s", name)
        # Invalidate the old marker first so that partially overwritten outputs are never treated as complete.
        filesystem.write_text(self.spark, path, "{}")
        with scratch_scope(self.spark):
            marker = {
                "attempt": uuid.uuid4().hex,
                "settings": settings,
                "figures": stage(),
            }
        filesystem.write_text(self.spark, path, json.dumps(marker, indent=2))
        return marker

    def _read_receipt(self, path: str) -> dict:
        try:
            return (
                json.loads(filesystem.read_text(self.spark, path))
                if filesystem.exists(self.spark, path)
                else {}
            )
        except json.JSONDecodeError:
            return {}

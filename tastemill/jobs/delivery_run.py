"""Incremental pipeline between retrainings: apply new reviews to the stored state and publish dated recommendations."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs.cleaning import dictionary_table
from tastemill.jobs.publishing import LoadOptions, merge_export, serving_table
from tastemill.jobs.training import TrainingSettings
from tastemill.operators.als import fit_model
from tastemill.operators.dictionaries import (
    encode,
    build_new_entries,
    select_dictionary,
)
from tastemill.operators.frames import union_batches
from tastemill.operators.least_squares import fold_in
from tastemill.operators.model import FactorModel
from tastemill.operators.ratings import ratings_matrix
from tastemill.operators.recommend import build_recommendation_documents
from tastemill.operators.reviews import get_distinct_triples
from tastemill.schemas import (
    ENCODED_RATINGS_SCHEMA,
    FACTORS_SCHEMA,
    PAIR_COLUMNS,
    RATING_COLUMNS,
    ID_COLUMN_BY_SIDE,
)
from tastemill.sources.json_export import write_export
from tastemill.sources.model_store import save_model
from tastemill.sources.scratch import materialize, scratch_scope
from tastemill.sources.stored_table import AppendTable


class IncrementalPipeline:
    """Incremental job that stores its ``dictionaries``, ``ratings``, ``vectors`` and ``model`` in ``state_dir``.

    The first batch, normally the full archive, trains the model. Later batches only append ids, ratings and folded-in
    vectors. Each append is tagged with the run date and a hash of the reviews, and is computed from the state before
    that tag. The latest run is therefore idempotent: interrupted or not, a rerun produces the same ids, vectors and
    recommendations. Reruns of older batches are skipped because they would backdate newer recommendations.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table_path: str,
        settings: TrainingSettings = TrainingSettings(),
    ):
        self.spark = spark
        self.settings = settings
        self.dictionaries = dictionary_table(spark, f"{state_dir}/dictionaries")
        self.ratings = AppendTable(
            spark, f"{state_dir}/ratings", ENCODED_RATINGS_SCHEMA, sort_by=PAIR_COLUMNS
        )
        self.vectors = AppendTable(
            spark, f"{state_dir}/vectors", f"side string, {FACTORS_SCHEMA}"
        )
        self.model_path = f"{state_dir}/model"
        self.quarantine_path = f"{state_dir}/rejected_documents"
        self.table_path = table_path

    def run(self, raw_reviews: DataFrame, run_date: date, export_path: str) -> int:
        """Ingest reviews, then export and publish recommendations for users with a newly rated product.

        Returns the number of users exported.
        """
        with scratch_scope(self.spark):
            triples = materialize(get_distinct_triples(raw_reviews))
            digest = triples.agg(F.hex(F.bit_xor(F.xxhash64(*RATING_COLUMNS)))).first()[
                0
            ]
            tag = f"{run_date}-{digest or 0}"
            if self.vectors.has(tag) and self._has_published_after(run_date):
                return 0

            _append_if_absent(
                self.dictionaries,
                tag,
                lambda: build_new_entries(self.dictionaries.read(), triples),
            )
            batch_ratings = materialize(encode(triples, self.dictionaries.read()))
            existing_ratings = self.ratings.read(
                before=tag, matching=batch_ratings.select("user_id")
            )
            new_ratings = self.ratings.append(
                batch_ratings.join(existing_ratings, RATING_COLUMNS, "left_anti"), tag
            )
            _append_if_absent(self.vectors, tag, self._new_vectors)
            model = self.model()
            save_model(model, self.model_path)

            affected_users = new_ratings.join(
                existing_ratings, PAIR_COLUMNS, "left_anti"
            ).select("user_id")
            rated_pairs = materialize(
                self.ratings.read(matching=affected_users)
                .select(PAIR_COLUMNS)
                .distinct()
            )
            documents = build_recommendation_documents(
                model, rated_pairs, self.settings.top_n
            )
            n_users = write_export(
                documents.withColumn("generated_at", F.lit(run_date)),
                export_path,
                self.settings.layout,
            )
            options = LoadOptions(self.settings.layout)
            merge_export(
                self.spark, export_path, self.table_path, self.quarantine_path, options
            )
        return n_users

    def model(self) -> FactorModel:
        vectors = self.vectors.read()
        return FactorModel.of(
            *(
                vectors.filter(F.col("side") == side).drop("side")
                for side in ID_COLUMN_BY_SIDE
            )
        )

    def served_with_raw_ids(self) -> DataFrame:
        """Return the serving table joined with each user's raw ``reviewer_id``."""
        users = select_dictionary(
            self.dictionaries.read(), "user", "reviewer_id", "user_id"
        )
        return serving_table(self.spark, self.table_path).read().join(users, "user_id")

    def _has_published_after(self, run_date: date) -> bool:
        return (
            not serving_table(self.spark, self.table_path)
            .read()
            .filter(F.col("generated_at") > run_date)
            .isEmpty()
        )

    def _new_vectors(self) -> DataFrame:
        if not self.vectors.exists():
            return fit_model(
                materialize(ratings_matrix(self.ratings.read())), self.settings.als
            ).all_vectors()
        cold_start_ids = self.dictionaries.read().join(
            self.vectors.read(), ["side", "id"], "left_anti"
        )
        ids_per_side = (
            select_dictionary(cold_start_ids, side, "raw_id", column).select(column)
            for side, column in ID_COLUMN_BY_SIDE.items()
        )
        cold_start_ratings = union_batches(
            self.ratings.read(matching=ids) for ids in ids_per_side
        ).distinct()
        return fold_in(
            self.model(),
            ratings_matrix(cold_start_ratings),
            self.settings.als.reg_param,
        )[1]


def _append_if_absent(
    table: AppendTable, tag: str, build_rows: Callable[[], DataFrame]
) -> None:
    if not table.has(tag):
        table.append(build_rows(), tag)

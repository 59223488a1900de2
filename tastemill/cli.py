"""Command-line interface. Run ``python -m tastemill COMMAND``, or ``spark-submit`` with ``tastemill/__main__.py``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs import cleaning, publishing, training
from tastemill.jobs.backtest import run_backtest
from tastemill.jobs.delivery_run import IncrementalPipeline
from tastemill.jobs.full_run import FullPipeline
from tastemill.operators import least_squares, serving
from tastemill.operators.als import AlsSettings, fit_model
from tastemill.operators.ratings import ratings_matrix
from tastemill.operators.recommend import build_recommendation_documents
from tastemill.operators.reviews import get_complete_triples
from tastemill.plans.catalog import named_queries
from tastemill.schemas import INTERACTIONS_SCHEMA, LINES_SCHEMA
from tastemill.session import build_session
from tastemill.sources import filesystem
from tastemill.sources.json_export import LAYOUTS, write_export
from tastemill.sources.lines import read_reviews
from tastemill.sources.model_store import load_model, save_model
from tastemill.sources.scratch import materialize
from tastemill.sources.stored_table import ConcurrentWriteError, KeyedTable
from tastemill.streaming.refresh import ModelRefresh
from tastemill.streaming.reviews import ingest_reviews
from tastemill.streaming.runner import (
    StreamOptions,
    read_parquet_stream,
    read_text_stream,
)
from tastemill.streaming.serving import (
    apply_documents,
    open_rejected_lines_table,
    retire_rated,
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using the given Spark session or a new one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    try:
        arguments.run(spark or build_session(), arguments)
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        ConcurrentWriteError,
    ) as error:
        raise SystemExit(f"tastemill: {error}") from error


def _clean(spark: SparkSession, arguments: Arguments) -> None:
    """Clean raw reviews and write an encoded ratings CSV, id dictionaries and reports."""
    cleaning.run_cleaning(
        spark, arguments.input, arguments.output, _cleaning_settings(arguments)
    )


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Train on ratings CSV files and export each user's top-N unrated products as JSON."""
    model_path = None if arguments.no_save_model else arguments.model_output
    result = training.run_training(
        spark,
        arguments.input,
        arguments.output,
        model_path,
        _training_settings(arguments),
    )
    print(json.dumps(result._asdict()))


def _fit(spark: SparkSession, arguments: Arguments) -> None:
    """Fit a new model or update a saved one from a Parquet ratings table, and save the result."""
    ratings = materialize(ratings_matrix(_read_interactions(spark, arguments.input)))
    settings = replace(_als_settings(arguments), implicit=arguments.implicit)
    if arguments.fold_into:
        model, _ = least_squares.fold_in(
            load_model(spark, arguments.fold_into), ratings, settings.reg_param
        )
    elif arguments.start_from:
        saved_model = load_model(spark, arguments.start_from)
        model, _ = least_squares.warm_start(
            saved_model, ratings, settings.iterations, settings.reg_param
        )
    else:
        model = fit_model(ratings, settings)
    save_model(model, arguments.output)


def _merge_reviews(spark: SparkSession, arguments: Arguments) -> None:
    """Merge raw reviews into a stored table of distinct triples."""
    cleaning.merge_reviews(read_reviews(spark, arguments.input), arguments.table)


def _extend_ids(spark: SparkSession, arguments: Arguments) -> None:
    """Add new users and products from raw reviews to the stored id dictionaries, preserving existing ids."""
    cleaning.extend_dictionaries(
        get_complete_triples(read_reviews(spark, arguments.input)), arguments.table
    )


def _process_delivery(spark: SparkSession, arguments: Arguments) -> None:
    """Update the stored ids, ratings and model with new reviews, and republish recommendations for affected users."""
    settings = training.TrainingSettings(
        _als_settings(arguments), top_n=arguments.top_n, layout=arguments.layout
    )
    job = IncrementalPipeline(spark, arguments.state, arguments.table, settings)
    print(
        json.dumps(
            {
                "n_users": job.run(
                    read_reviews(spark, arguments.input),
                    arguments.date,
                    arguments.output,
                )
            }
        )
    )


def _backtest(spark: SparkSession, arguments: Arguments) -> None:
    """Train and publish as of a past date, and evaluate each user's recommendations against later ratings."""
    paths = (arguments.model, arguments.table)
    settings = (_als_settings(arguments), arguments.top_n)
    report = run_backtest(
        _read_interactions(spark, arguments.input), arguments.date, *paths, *settings
    )
    filesystem.get_overwrite_writer(report, arguments.output).parquet(arguments.output)


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Export recommendations from a saved model for the users in ratings CSV files, without training."""
    model = load_model(spark, arguments.model)
    ratings = training.load_ratings(spark, arguments.input)
    write_export(
        build_recommendation_documents(model, ratings, arguments.top_n),
        arguments.output,
        arguments.layout,
    )


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the serving table with a JSON export, or merge the export into it."""
    job = publishing.merge_export if arguments.merge else publishing.load_export
    options = publishing.LoadOptions(arguments.layout, arguments.date)
    job(spark, arguments.input, arguments.table, arguments.quarantine, options)


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Clean, train, generate and load in one work directory, resuming from the first incomplete stage."""
    settings = _cleaning_settings(arguments), _training_settings(arguments)
    print(
        json.dumps(
            FullPipeline(
                spark, arguments.input, arguments.output, *settings, arguments.date
            ).run()
        )
    )


def _lookup(spark: SparkSession, arguments: Arguments) -> None:
    """Print one user's document from the serving table."""
    documents = _open_existing_table(spark, arguments.table).read(
        matching=F.col("user_id") == arguments.user_id
    )
    row = serving.lookup_user(documents, arguments.user_id).first()
    if row is None:
        raise ValueError(f"No recommendations for user {arguments.user_id}")
    if row.status != "ok":
        raise ValueError(f"The stored document of user {arguments.user_id} is invalid")
    print(
        json.dumps(
            {
                name: value
                for name, value in row.asDict(recursive=True).items()
                if name != "status"
            }
        )
    )


def _list(spark: SparkSession, arguments: Arguments) -> None:
    """Print the first documents in the serving table, one per line."""
    documents = serving.list_documents(
        _open_existing_table(spark, arguments.table).read(), arguments.limit
    )
    _print_rows(documents.orderBy("doc_no").drop("doc_no"))


def _stats(spark: SparkSession, arguments: Arguments) -> None:
    """Print the number of documents in the serving table and the mean score of the first ten."""
    _print_rows(
        serving.compute_table_stats(_open_existing_table(spark, arguments.table).read())
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on a directory of Parquet tables."""
    query = named_queries()[arguments.name]
    kwargs = {}
    if arguments.checkpoint:
        kwargs["options"] = StreamOptions(arguments.checkpoint)
    if arguments.keep_at:
        kwargs["keep_at"] = arguments.keep_at
    if not kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise ValueError(
            "Only a streaming query takes --checkpoint, and only one that saves something takes --keep-at"
        )
    result = query(spark, arguments.data, **kwargs)
    if arguments.output:
        filesystem.get_overwrite_writer(result, arguments.output).parquet(
            arguments.output
        )
    else:
        result.show(truncate=100)


def _stream_reviews(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest incoming JSON Lines review files into a table of distinct triples."""
    triples = cleaning.triples_table(spark, f"{arguments.output}/triples")
    lines = read_text_stream(spark, arguments.input, _stream_settings(arguments))
    _run_stream(
        spark, arguments, ingest_reviews, lines, triples, f"{arguments.output}/landing"
    )


def _stream_documents(spark: SparkSession, arguments: Arguments) -> None:
    """Apply incoming Parquet files of numbered JSON documents to the serving table."""
    lines = read_parquet_stream(
        spark, arguments.input, LINES_SCHEMA, _stream_settings(arguments)
    )
    tables = publishing.serving_table(
        spark, arguments.table
    ), open_rejected_lines_table(spark, arguments.quarantine)
    _run_stream(spark, arguments, apply_documents, lines, *tables)


def _stream_ratings(spark: SparkSession, arguments: Arguments) -> None:
    """Remove rated products from served recommendations as Parquet ratings files arrive."""
    ratings = read_parquet_stream(
        spark, arguments.input, INTERACTIONS_SCHEMA, _stream_settings(arguments)
    )
    _run_stream(
        spark,
        arguments,
        retire_rated,
        ratings,
        _open_existing_table(spark, arguments.table),
    )


def _stream_retraining(spark: SparkSession, arguments: Arguments) -> None:
    """Retrain a saved model and republish its recommendations whenever incoming ratings show that it is stale."""
    ratings = read_parquet_stream(
        spark, arguments.input, INTERACTIONS_SCHEMA, _stream_settings(arguments)
    )
    _run_stream(
        spark,
        arguments,
        ModelRefresh(
            spark, load_model(spark, arguments.model), arguments.output
        ).follow,
        ratings,
    )


def _run_stream(
    spark: SparkSession, arguments: Arguments, job: Callable, *job_args
) -> None:
    job(*job_args, _stream_settings(arguments))
    if arguments.interval:
        spark.streams.awaitAnyTermination()


def _open_existing_table(spark: SparkSession, path: str) -> KeyedTable:
    table = publishing.serving_table(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"No serving table at {path}")
    return table


def _read_interactions(spark: SparkSession, path: str) -> DataFrame:
    filesystem.require_input(spark, path)
    return spark.read.schema(INTERACTIONS_SCHEMA).parquet(path)


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True)))


def _cleaning_settings(arguments: Arguments) -> cleaning.CleaningSettings:
    return cleaning.CleaningSettings(
        arguments.min_user_reviews, arguments.min_product_reviews, arguments.max_lines
    )


def _als_settings(arguments: Arguments) -> AlsSettings:
    return AlsSettings(
        arguments.rank, arguments.max_iter, arguments.reg_param, arguments.seed
    )


def _training_settings(arguments: Arguments) -> training.TrainingSettings:
    return training.TrainingSettings(
        _als_settings(arguments),
        arguments.test_ratio,
        arguments.top_n,
        arguments.layout,
    )


def _stream_settings(arguments: Arguments) -> StreamOptions:
    return StreamOptions(
        arguments.checkpoint, arguments.interval, arguments.files_per_batch
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemill", description="Every path may be local or a URI."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable, **paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, help_text in paths.items():
            subparser.add_argument(
                f"--{flag}", required=True, metavar="PATH", help=help_text
            )
        for add_group in option_groups:
            add_group(subparser)
        return subparser

    reviews_help = "JSON Lines files or a Parquet archive"
    ratings_help = "ratings CSV files"
    table_help = "the serving table"
    source_help = "the folder in which files arrive"
    quarantine_help = "where invalid documents go"
    add_command(
        "clean",
        _clean,
        _add_cleaning_options,
        input=reviews_help,
        output="the folder for all outputs",
    )
    train_parser = add_command(
        "train",
        _train,
        _add_training_options,
        _add_export_options,
        input=ratings_help,
        output="the JSON export",
    )
    train_parser.add_argument(
        "--model-output",
        default="models/als_model",
        metavar="PATH",
        help="default: %(default)s",
    )
    train_parser.add_argument("--no-save-model", action="store_true")
    add_command(
        "export",
        _export,
        _add_export_options,
        model="a saved model",
        input=ratings_help,
        output="the JSON export",
    )
    load_parser = add_command(
        "load",
        _load,
        input="a JSON array or JSON Lines",
        table=table_help,
        quarantine=quarantine_help,
    )
    load_parser.add_argument(
        "--merge",
        action="store_true",
        help="keep the users whom the export does not mention",
    )
    load_parser.add_argument(
        "--layout", choices=LAYOUTS, help="default: told from how the export begins"
    )
    load_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="generated_at for documents that carry none",
    )
    pipeline_options = _add_cleaning_options, _add_training_options, _add_export_options
    run_parser = add_command(
        "run", _run, *pipeline_options, input=reviews_help, output="the work folder"
    )
    run_parser.add_argument(
        "--date", type=date.fromisoformat, help="generated_at for the served documents"
    )
    parquet_help = "a Parquet table of ratings"
    state_help = "the folder of kept ids, ratings and model"
    mode_group = add_command(
        "fit", _fit, _add_als_options, input=parquet_help, output="the model"
    ).add_mutually_exclusive_group()
    mode_group.add_argument(
        "--implicit",
        action="store_true",
        help="take positive ratings as signs of interest",
    )
    mode_group.add_argument(
        "--start-from", metavar="PATH", help="go on training this saved model"
    )
    mode_group.add_argument(
        "--fold-into",
        metavar="PATH",
        help="only add the ids that this saved model lacks",
    )
    add_command(
        "merge-reviews",
        _merge_reviews,
        input=reviews_help,
        table="the table of triples",
    )
    add_command("extend-ids", _extend_ids, input=reviews_help, table="the dictionaries")
    als_date_options = _add_als_options, _add_date_option
    add_command(
        "deliver",
        _process_delivery,
        *als_date_options,
        _add_export_options,
        input=reviews_help,
        state=state_help,
        table=table_help,
        output="the export",
    )
    add_command(
        "backtest",
        _backtest,
        *als_date_options,
        _add_top_n_option,
        input=parquet_help,
        model="a folder",
        table=table_help,
        output="a report",
    )
    add_command("lookup", _lookup, table=table_help).add_argument("user_id", type=int)
    add_command("list", _list, table=table_help).add_argument(
        "--limit", type=int, default=100, help="0 lists everything"
    )
    add_command("stats", _stats, table=table_help)
    query_parser = add_command("query", _query, data="the folder of tables")
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output",
        metavar="PATH",
        help="write all rows as Parquet instead of showing the first",
    )
    query_parser.add_argument(
        "--checkpoint",
        metavar="PATH",
        help="where a streaming query keeps its progress and tables",
    )
    query_parser.add_argument(
        "--keep-at",
        metavar="PATH",
        help="where a query keeps the model or tables that it saves",
    )
    add_command(
        "follow-reviews",
        _stream_reviews,
        _add_stream_options,
        input=source_help,
        output="the folder for all outputs",
    )
    add_command(
        "follow-documents",
        _stream_documents,
        _add_stream_options,
        input=source_help,
        table=table_help,
        quarantine=quarantine_help,
    )
    add_command(
        "follow-ratings",
        _stream_ratings,
        _add_stream_options,
        input=source_help,
        table=table_help,
    )
    add_command(
        "follow-model",
        _stream_retraining,
        _add_stream_options,
        input=source_help,
        model="a saved model",
        output="a work folder",
    )
    return parser


def _add_number_option(
    options: argparse.ArgumentParser, flag: str, default: float, help_text: str
) -> None:
    options.add_argument(
        flag,
        type=type(default),
        default=default,
        metavar="N",
        help=f"{help_text} (default: {default})",
    )


def _add_cleaning_options(options: argparse.ArgumentParser) -> None:
    defaults = cleaning.CleaningSettings()
    _add_number_option(
        options,
        "--min-user-reviews",
        defaults.min_user_reviews,
        "fewest reviews that keep a user",
    )
    _add_number_option(
        options,
        "--min-product-reviews",
        defaults.min_product_reviews,
        "fewest reviews that keep a product",
    )
    _add_number_option(
        options, "--max-lines", 0, "read only the first raw lines; 0 reads all"
    )


def _add_als_options(options: argparse.ArgumentParser) -> None:
    defaults = AlsSettings()
    _add_number_option(options, "--rank", defaults.rank, "values per vector")
    _add_number_option(
        options, "--max-iter", defaults.iterations, "training iterations"
    )
    _add_number_option(
        options, "--reg-param", defaults.reg_param, "regularisation strength"
    )
    _add_number_option(
        options,
        "--seed",
        defaults.seed,
        "seed of the starting vectors and of any split",
    )


def _add_training_options(options: argparse.ArgumentParser) -> None:
    _add_als_options(options)
    _add_number_option(
        options,
        "--test-ratio",
        training.TrainingSettings().test_ratio,
        "share of the ratings to hold out",
    )


def _add_date_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the lists' date, as YYYY-MM-DD",
    )


def _add_export_options(options: argparse.ArgumentParser) -> None:
    _add_top_n_option(options)
    options.add_argument(
        "--layout",
        choices=LAYOUTS,
        default="array",
        help="one file, or a folder of JSON Lines files",
    )


def _add_top_n_option(options: argparse.ArgumentParser) -> None:
    _add_number_option(
        options, "--top-n", training.TrainingSettings().top_n, "products per user"
    )


def _add_stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="where progress and state are kept",
    )
    options.add_argument(
        "--interval",
        help="keep running at this pace, such as '1 minute'; default: catch up and stop",
    )
    options.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="default: all files that are waiting",
    )

"""Run the batch jobs from the command line. Master and resources come from spark-submit."""

import argparse
import importlib
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hamsift.errors import InputError
from hamsift.functions.labels import SPLIT_SEED, TRAIN_FRACTION
from hamsift.jobs import classify, export
from hamsift.jobs.collections import copy_collection, refresh_collection
from hamsift.jobs.daily_filter import write_daily_partitions
from hamsift.jobs.intake import audit_corpus
from hamsift.operators.evaluation import summarize_models
from hamsift.operators.label_audit import SUSPECT_ODDS
from hamsift.operators.scoring import Scorer, with_prediction
from hamsift.operators.training import FitSettings, label_and_split
from hamsift.operators.vocabulary import Vocabulary
from hamsift.operators.word_counts import MIN_COUNT
from hamsift.sources.collection import SAVE_MODES, Collection
from hamsift.sources.labeled_text import read_labeled_tsv
from hamsift.sources.models import STANDARD_MODEL, LinearModels
from hamsift.sources.tables import SCHEMAS

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_LABELED_FILES_HELP = "headerless text files whose lines are label, tab, text"
_MODELS_HELP = (
    "saved models, or a folder with the tables supplied_models and model_weights"
)
_MAX_DISPLAY_ROWS = 50


def _classify(spark: SparkSession, args: Arguments) -> None:
    """Train a classifier and compare it with a baseline model on the same test set."""
    baseline_model = LinearModels.load(spark, args.models).only(args.model_name)
    classify.classify_and_compare(
        spark, args.input, baseline_model, args.min_count, args.train_share, args.seed
    ).show(truncate=False)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a classifier, save it and show its metrics on the test set."""
    settings = FitSettings()
    if args.ridge:
        settings = FitSettings.ridge(args.ridge)
    elif args.sparse:
        settings = FitSettings.sparse(args.sparse)
    lines = read_labeled_tsv(spark, args.input)
    messages = label_and_split(lines, "raw_line", args.train_share, args.seed)
    classify.train_classifier(messages, args.output, settings, args.min_count)
    scorer = Scorer(LinearModels.load(spark, args.output))
    summarize_models(
        scorer.score(messages.filter("NOT is_training")), scorer.names
    ).show()


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Add each model's margin and prediction to a table of messages."""
    scored = Scorer(LinearModels.load(spark, args.models)).score(
        spark.read.parquet(args.input)
    )
    with_prediction(scored).write.parquet(args.output)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Quarantine messages whose label a leave-one-out model confidently contradicts."""
    audited = audit_corpus(
        spark.read.parquet(args.input), args.output, args.quarantine, args.odds
    )
    audited.groupBy("target", "suspect").count().orderBy("target", "suspect").show()


def _save_vocabulary(spark: SparkSession, args: Arguments) -> None:
    """Save the sorted vocabulary of frequent words."""
    vocabulary = export.build_word_list(spark, args.input, args.output, args.min_count)
    print(f"{vocabulary.size} words")


def _export_matrix(spark: SparkSession, args: Arguments) -> None:
    """Write class labels and word counts as TSV files, overwriting any previous export."""
    vocabulary = Vocabulary.load(spark, args.word_list)
    export.export_matrix(spark, args.input, args.output, vocabulary)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Append one document per line to a collection."""
    collection = Collection(args.target_format, dict(args.target))
    export.export_documents(
        spark, args.input, collection, args.quarantine, args.min_count, args.tokens_from
    )


def _copy(spark: SparkSession, args: Arguments) -> None:
    """Copy a collection's documents, preserving all fields and keys."""
    source = Collection(args.source_format, dict(args.source))
    target = Collection(args.target_format, dict(args.target))
    copy_collection(spark, source, target, args.mode, args.quarantine)


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert documents into a collection by key, keeping the latest write."""
    collection = Collection(args.target_format, dict(args.target))
    collection.upsert(spark.read.schema(SCHEMAS["doc_writes"]).parquet(args.input))
    if args.compact:
        collection.compact(spark)


def _bucket(spark: SparkSession, args: Arguments) -> None:
    """Bucket a collection by key so that small writes touch few files."""
    Collection(args.target_format, dict(args.target)).bucket(spark)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a collection's cleaned texts and vectors in place."""
    collection = Collection(args.target_format, dict(args.target))
    refresh_collection(spark, collection, Vocabulary.load(spark, args.word_list))


def _filter(spark: SparkSession, args: Arguments) -> None:
    """Classify incoming messages and write them partitioned by day and verdict."""
    messages = spark.read.schema(SCHEMAS["incoming_sms"]).parquet(args.input)
    models = LinearModels.load(spark, args.models)
    write_daily_partitions(messages, models, args.output, args.first_day, args.last_day)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of tables."""
    result = args.name(spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.rpartition(".")
    try:
        return getattr(importlib.import_module(f"hamsift.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"no such query in hamsift.plans: {name}"
        ) from None


def _parse_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _add_collection_arguments(parser: argparse.ArgumentParser, role: str) -> None:
    parser.add_argument(f"--{role}-format", default="json", help="a Spark data source")
    parser.add_argument(
        f"--{role}",
        type=_parse_option,
        nargs="+",
        required=True,
        metavar="KEY=VALUE",
        help="its options, such as path=FOLDER",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hamsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, description in path_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=description
            )
        return subparser

    classify_parser = add_command(
        "classify", _classify, input=_LABELED_FILES_HELP, models=_MODELS_HELP
    )
    classify_parser.add_argument("--model-name", default=STANDARD_MODEL)

    train_parser = add_command(
        "train", _train, input=_LABELED_FILES_HELP, output="where to save the model"
    )
    penalty_group = train_parser.add_mutually_exclusive_group()
    penalty_group.add_argument(
        "--ridge", type=float, metavar="PENALTY", help="squared penalty"
    )
    penalty_group.add_argument(
        "--sparse", type=float, metavar="PENALTY", help="absolute-value penalty"
    )

    add_command(
        "predict",
        _predict,
        input="Parquet with sms_text",
        models=_MODELS_HELP,
        output="a new folder",
    )
    output_options = {
        "output": "a new folder for the plausible rows",
        "quarantine": "one for the others",
    }
    audit_parser = add_command(
        "audit", _audit, input="Parquet with label and sms_text", **output_options
    )
    audit_parser.add_argument(
        "--odds", type=float, default=SUSPECT_ODDS, help="needed against a label"
    )

    vocabulary_parser = add_command(
        "word-list", _save_vocabulary, input=_LABELED_FILES_HELP, output="a new folder"
    )
    add_command(
        "matrix",
        _export_matrix,
        input=_LABELED_FILES_HELP,
        word_list="a saved word list",
        output="a folder",
    )

    export_parser = add_command("export", _export, input=_LABELED_FILES_HELP)
    _add_collection_arguments(export_parser, "target")
    export_parser.add_argument(
        "--quarantine", help="set refused lines aside here instead of stopping"
    )
    export_parser.add_argument(
        "--tokens-from", choices=["raw", "cleaned"], default="raw"
    )

    copy_parser = add_command("copy", _copy)
    _add_collection_arguments(copy_parser, "source")
    _add_collection_arguments(copy_parser, "target")
    copy_parser.add_argument("--mode", choices=SAVE_MODES, default="errorifexists")
    copy_parser.add_argument(
        "--quarantine", help="set corrupt lines aside here instead of stopping"
    )

    upsert_parser = add_command(
        "upsert", _upsert, input="Parquet writes with _id, written_at and write_id"
    )
    _add_collection_arguments(upsert_parser, "target")
    upsert_parser.add_argument(
        "--compact", action="store_true", help="put the writes into the files too"
    )
    _add_collection_arguments(add_command("bucket", _bucket), "target")
    _add_collection_arguments(
        add_command("refresh", _refresh, word_list="a saved word list"), "target"
    )

    filter_parser = add_command(
        "filter",
        _filter,
        input="Parquet deliveries",
        models=_MODELS_HELP,
        output="a folder",
    )
    filter_parser.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    filter_parser.add_argument("--last-day", type=date.fromisoformat, default=date.max)

    query_parser = add_command("query", _query, tables="a folder of Parquet tables")
    query_parser.add_argument(
        "name", type=_resolve_query, help="such as evaluation.error_rates"
    )
    query_parser.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )

    for subparser in (classify_parser, train_parser, vocabulary_parser, export_parser):
        subparser.add_argument("--min-count", type=int, default=MIN_COUNT)
    for subparser in (classify_parser, train_parser):
        subparser.add_argument("--train-share", type=float, default=TRAIN_FRACTION)
        subparser.add_argument("--seed", type=int, default=SPLIT_SEED)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("hamsift").getOrCreate()
    try:
        args.run(spark, args)
    except (InputError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"hamsift: {error}") from error

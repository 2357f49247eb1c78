"""Command-line interface. Commands print a preview of their result, or exit with 1 on a ``HoldfastError``."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast import catalogue, defaults, plans, streaming
from holdfast.errors import HoldfastError, InvalidInputError, QualityGateError
from holdfast.functions.metrics import QualityGate
from holdfast.operators.gaps import NUMERIC_STRATEGIES, TEXT_STRATEGIES
from holdfast.operators.preprocessing import MAX_CATEGORIES_SETTING
from holdfast.operators.scoring import summary
from holdfast.operators.training import (
    CANDIDATES,
    LOGISTIC_REGRESSION,
    Candidate,
    TrainedModel,
)
from holdfast.plans import (
    cleaning,
    evaluation,
    exploration,
    features,
    ingestion,
    preprocessing,
    scoring,
    selection,
)
from holdfast.schema import LABEL, REQUIRED_NAMES
from holdfast.session import build_session, write_parquet
from holdfast.sources import datasets
from holdfast.sources.model_store import ModelStore
from holdfast.sources.outputs import publish
from holdfast.sources.tables import read_with_stored_schema
from holdfast.streaming.sinks import Pace

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in (
            catalogue.discover_jobs(plans) | catalogue.discover_jobs(streaming)
        ).items():
            print(f"{name:30} {catalogue.get_job_description(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    settings = (
        {MAX_CATEGORIES_SETTING: str(args.max_categories)}
        if getattr(args, "max_categories", None)
        else {}
    )
    try:
        args.command(build_session(settings=settings), args).show(truncate=60)
    except HoldfastError as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check a CSV file, or a folder of them, and write the audit."""
    return ingestion.ingest_path(spark, args.path, args.output, args.required)


def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile a raw customer table, and write the report and its checklist."""
    return exploration.explore_table(_read_source(spark, args), args.output)


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a raw customer table and write it as CSV."""
    cleaning_args = args.fill_numbers, args.fill_text, args.drop, args.max_missing_share
    return cleaning.clean_table(_read_source(spark, args), args.output, *cleaning_args)


def _features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a raw customer table and write it with the derived features."""
    return features.feature_table(
        _read_source(spark, args), args.output, args.max_missing_share
    )


def _preprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save a preprocessor."""
    return preprocessing.preprocess_table(
        _read_source(spark, args), args.output, args.target
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train several kinds of model; track them all, and save and register the best."""
    return selection.select_model(
        _read_source(spark, args),
        args.output,
        args.experiment,
        args.tracking,
        candidates=_build_candidates(args),
        gate=_build_quality_gate(args) if args.enforce else None,
        test_share=args.test_share,
        seed=args.seed,
    )


def _release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train from the delivered files, and fail unless the model passes the quality gate."""
    result_df = selection.gated_release_from_extracts(
        spark,
        args.data_dir,
        args.output,
        _build_candidates(args),
        _build_quality_gate(args),
    )
    result_row = result_df.first()
    if not result_row.registered:
        reason = _build_quality_gate(args).explain(
            result_row.gate, result_row.roc_auc, result_row.recall
        )
        raise QualityGateError(f"Quality gate failed: {reason}.")
    return result_df


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the evaluation report of a trained model, or of a table with the columns churned and score."""
    if args.models:
        model = _load_model(spark, args)
        source_df = _read_source(spark, args)
        return evaluation.evaluate_model(
            source_df,
            model,
            args.output,
            _build_quality_gate(args),
            args.enforce,
            args.model_name,
        )
    return evaluation.evaluate_scores(
        _read_source(spark, args),
        args.key,
        args.output,
        _build_quality_gate(args),
        args.enforce,
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score customers with a trained model."""
    model = _load_model(spark, args)
    return summary(
        scoring.score_table(
            _read_source(spark, args), model, args.output, args.threshold
        )
    )


def _score_campaigns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score customers by the campaigns and saved models of a data folder."""
    scoring_args = args.model_name, args.threshold
    source_df = _read_source(spark, args)
    model = _load_model(spark, args) if args.models else None
    return summary(
        scoring.score_batch(
            spark, args.data_dir, args.output, *scoring_args, source_df, model
        )
    )


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any batch job over a data folder; a report that stores nothing itself is written as Parquet."""
    job = catalogue.discover_jobs(plans)[args.job]
    options = _get_model_options(spark, args, job)
    if job is scoring.score_batch:
        # Pass the rows explicitly so that empty input is rejected.
        options["rows"] = read_with_stored_schema(spark, args.data_dir, "campaign_rows")
    if catalogue.accepts_argument(job, "output_dir"):
        return job(spark, args.data_dir, output_dir=args.output, **options)
    with publish(spark, args.output) as output_dir:
        return write_parquet(job(spark, args.data_dir, **options), output_dir)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume a streaming job over a data folder."""
    job = catalogue.discover_jobs(streaming)[args.job]
    trigger_config = Pace(args.interval, args.files_per_batch)
    return job(
        spark,
        args.data_dir,
        args.output,
        trigger_config,
        **_get_model_options(spark, args, job),
    )


def _load_model(spark: SparkSession, args: Namespace) -> TrainedModel:
    return ModelStore(spark, args.models).load(args.model_name, args.model_version)


def _get_model_options(
    spark: SparkSession, args: Namespace, job: catalogue.Job
) -> dict[str, object]:
    if not args.models:
        return {}
    if catalogue.accepts_argument(job, "model"):
        return {"model": _load_model(spark, args)}
    if catalogue.accepts_argument(job, "store") and args.model_version is None:
        return {"store": ModelStore(spark, args.models), "model_name": args.model_name}
    raise InvalidInputError(f"{args.job} cannot be given a fixed model.")


def _build_candidates(args: Namespace) -> list[Candidate]:
    candidates = {model_type: CANDIDATES[model_type] for model_type in args.kinds}
    for model_type, param_name, value in args.set:
        if (
            model_type not in candidates
            or param_name not in candidates[model_type].settings
        ):
            raise InvalidInputError(
                f"No model to train has the setting {model_type}.{param_name}."
            )
        candidates[model_type] = candidates[model_type].varied(**{param_name: value})
    return list(candidates.values())


def _parse_hyperparameter(text: str) -> tuple[str, str, float]:
    key, value = text.split("=")
    model_type, param_name = key.split(".")
    return model_type, param_name, json.loads(value)


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    return datasets.ingest(spark, args.source, args.format, required=())


def _build_quality_gate(args: Namespace) -> QualityGate:
    return QualityGate(args.min_roc_auc, args.min_recall)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="holdfast",
        description="Subscription-churn analytics on Spark.",
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the jobs for run and stream."
    ).set_defaults(command=None)

    def add_command(
        name: str, command: Command, *argument_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--output", required=True, help="folder for the results")
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("path", help="CSV file or folder")
    ingest.add_argument(
        "--required",
        nargs="*",
        default=REQUIRED_NAMES,
        help="column names; none skips the check",
    )

    add_command("explore", _explore, _add_source_args)
    add_command("features", _features, _add_source_args, _add_max_missing_share_arg)
    add_command(
        "preprocess", _preprocess, _add_source_args, _add_max_categories_arg
    ).add_argument("--target", default=LABEL)

    clean = add_command("clean", _clean, _add_source_args, _add_max_missing_share_arg)
    clean.add_argument("--fill-numbers", choices=NUMERIC_STRATEGIES, default="median")
    clean.add_argument("--fill-text", choices=TEXT_STRATEGIES, default="most_frequent")
    clean.add_argument(
        "--drop", nargs="*", default=(), help="columns to leave out, by standard name"
    )

    train = add_command(
        "train",
        _train,
        _add_source_args,
        _add_quality_gate_args,
        _add_hyperparameter_args,
        _add_max_categories_arg,
    )
    train.add_argument(
        "--kinds", nargs="+", choices=CANDIDATES, default=list(CANDIDATES)
    )
    train.add_argument("--experiment", default=defaults.EXPERIMENT_NAME)
    train.add_argument(
        "--tracking", help="tracking folder; by default inside the output folder"
    )
    train.add_argument("--test-share", type=float, default=defaults.TEST_FRACTION)
    train.add_argument("--seed", type=int, default=defaults.SEED)
    train.add_argument(
        "--enforce", action="store_true", help="release nothing that misses the gate"
    )

    release = add_command(
        "release",
        _release,
        _add_data_dir_arg,
        _add_quality_gate_args,
        _add_hyperparameter_args,
        _add_max_categories_arg,
    )
    release.add_argument(
        "--kinds", nargs="+", choices=CANDIDATES, default=[LOGISTIC_REGRESSION]
    )

    evaluate = add_command(
        "evaluate",
        _evaluate,
        _add_source_args,
        _add_quality_gate_args,
        _add_model_selection_args,
    )
    evaluate.add_argument(
        "--models", help="a models folder, if the source holds labelled customers"
    )
    evaluate.add_argument(
        "--key",
        default="run_id",
        help="in a table of scores, the column that names the model",
    )
    evaluate.add_argument(
        "--enforce", action="store_true", help="fail if a model misses the gate"
    )

    score = add_command("score", _score, _add_source_args, _add_prediction_args)
    score.add_argument(
        "--models", required=True, help="the models folder that training wrote"
    )
    add_command(
        "score-campaigns",
        _score_campaigns,
        _add_source_args,
        _add_data_dir_arg,
        _add_prediction_args,
        _add_model_store_args,
    )

    run = add_command(
        "run",
        _run,
        _add_data_dir_arg,
        _add_model_store_args,
        _add_model_selection_args,
        _add_max_categories_arg,
    )
    run.add_argument("job", choices=catalogue.discover_jobs(plans), metavar="JOB")
    stream = add_command(
        "stream",
        _stream,
        _add_data_dir_arg,
        _add_model_store_args,
        _add_model_selection_args,
    )
    stream.add_argument(
        "job", choices=catalogue.discover_jobs(streaming), metavar="JOB"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it the job stops once caught up"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _add_source_args(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="file, folder or table")
    parser.add_argument(
        "--format",
        choices=datasets.FORMATS,
        help="by default taken from the suffix, else csv",
    )


def _add_data_dir_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="folder with the input tables"
    )


def _add_quality_gate_args(parser: ArgumentParser) -> None:
    parser.add_argument("--min-roc-auc", type=float, default=defaults.MIN_ROC_AUC)
    parser.add_argument("--min-recall", type=float, default=defaults.MIN_RECALL)


def _add_max_missing_share_arg(parser: ArgumentParser) -> None:
    help_text = "drop the columns with a larger share of missing values"
    parser.add_argument(
        "--max-missing-share",
        type=float,
        default=defaults.MAX_MISSING_SHARE,
        help=help_text,
    )


def _add_max_categories_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-categories",
        type=int,
        help="most categories that a preprocessor may learn",
    )


def _add_hyperparameter_args(parser: ArgumentParser) -> None:
    help_text = "such as random_forest.n_trees=500 or logistic_regression.tol=1e-5"
    parser.add_argument(
        "--set",
        nargs="+",
        type=_parse_hyperparameter,
        default=(),
        metavar="KIND.NAME=VALUE",
        help=help_text,
    )


def _add_model_store_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--models",
        help="a models folder that training wrote, to serve instead of the saved models",
    )


def _add_model_selection_args(parser: ArgumentParser) -> None:
    parser.add_argument("--model-name", default=defaults.SERVED_MODEL)
    parser.add_argument(
        "--model-version",
        type=int,
        help="a version in the models folder; by default the newest",
    )


def _add_prediction_args(parser: ArgumentParser) -> None:
    _add_model_selection_args(parser)
    parser.add_argument("--threshold", type=float, default=defaults.THRESHOLD)

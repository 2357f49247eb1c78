"""Batch scoring jobs for campaign rows and extract files, and the downstream campaign reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from holdfast import defaults
from holdfast.operators import campaigns, deliveries, scoring
from holdfast.operators.cleaning import extract_customer_labels
from holdfast.operators.scoring import RESULT_COLUMNS, Scorer
from holdfast.plans import inputs
from holdfast.schema import CUSTOMER_ID, FEATURES, PROBABILITY
from holdfast.session import checkpoint, write_parquet
from holdfast.sources.csv_files import write_csv
from holdfast.sources.datasets import Records, from_records
from holdfast.sources.outputs import publish
from holdfast.sources.tables import read_table


def score_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    default_model: str = defaults.SERVED_MODEL,
    default_threshold: float = defaults.THRESHOLD,
    rows: DataFrame | None = None,
    model: Scorer | None = None,
) -> DataFrame:
    """Compute each campaign row's probability, prediction and label using its campaign's model and threshold.

    If given, ``rows`` is scored instead of the stored campaign rows and must not be empty. Either input
    is rejected if feature columns are missing. If given, a trained ``model`` is used as ``default_model``.

    Writes all input columns, then ``outcome``, ``model_id`` and ``threshold`` (prefixed with ``scoring_``
    on a name collision), and the three result columns, which overwrite any from an earlier scoring run.
    """
    rows = (
        inputs.read_raw_campaign_rows(spark, data_dir)
        if rows is None
        else scoring.validate_input(rows)
    )
    keys = [
        name for name in ("row_id", "campaign_id", CUSTOMER_ID) if name in rows.columns
    ]
    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    nested_df = rows.drop(*RESULT_COLUMNS).select(
        struct("*").alias("input"), *keys, *FEATURES
    )
    lookup_tables = _read_campaigns_and_models(spark, data_dir)
    scored_df = campaigns.score_campaigns(
        nested_df, *lookup_tables, default_model, default_threshold, model
    )
    aliases = {
        name: _unused_name(name, rows.columns)
        for name in ("outcome", "model_id", "threshold")
    }
    output_df = scored_df.withColumnsRenamed(aliases).select(
        "input.*", *aliases.values(), *RESULT_COLUMNS
    )
    with publish(spark, output_dir, "scored_batch") as path:
        saved_df = write_parquet(output_df, path)
    return saved_df.select(
        *keys,
        *(col(alias).alias(name) for name, alias in aliases.items()),
        *RESULT_COLUMNS,
    )


def score_table(
    rows: DataFrame,
    model: Scorer,
    output_dir: str | None = None,
    threshold: float = defaults.THRESHOLD,
) -> DataFrame:
    """Score any customer table with a single model, and write it with the three result columns appended.

    Rejects input that is empty or missing feature columns. Column names are case-insensitive.
    """
    scored_df = scoring.score_rows(scoring.validate_input(rows), model, threshold)
    with publish(rows.sparkSession, output_dir, "scored") as path:
        return write_parquet(scored_df, path)


def predict(
    spark: SparkSession,
    customers: Records,
    model: Scorer,
    threshold: float = defaults.THRESHOLD,
) -> list[dict[str, object]]:
    """Score one customer dict or a small batch, returning predictions in the service's format and in input order."""
    rows = scoring.validate_input(from_records(spark, customers))
    predictions = (
        scoring.score_rows(rows, model, threshold).select(*RESULT_COLUMNS).collect()
    )
    return [
        {
            "churn": churn,
            "probability": probability,
            "label": label,
            "threshold": threshold,
        }
        for probability, churn, label in predictions
    ]


def score_extract_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Scorer | None = None,
) -> DataFrame:
    """Score extract files regardless of column case and order, using the served model by default.

    Writes ``scored`` as CSV and ``refused_files`` as Parquet. No lines are scored if no model is available.
    """
    validated_files = deliveries.Deliveries.judge_for_scoring(
        *inputs.read_extracts(spark, data_dir)
    )
    rows = scoring.with_probability(
        deliveries.extract_scoring_rows(validated_files),
        model or inputs.load_served_model(spark, data_dir),
    )
    scored_df = checkpoint(
        scoring.with_decision(rows.dropna(subset=[PROBABILITY])).drop(
            PROBABILITY, "model_id"
        )
    )
    with publish(spark, output_dir, "scored_files") as path:
        write_csv(scored_df, f"{path}/scored")
        validated_files.refused().write.parquet(f"{path}/refused_files")
    return scored_df.select(*deliveries.LINE_KEY, CUSTOMER_ID, *RESULT_COLUMNS)


def campaign_score_summary(
    spark: SparkSession, data_dir: str, model: Scorer | None = None
) -> DataFrame:
    """Summarise scored and flagged rows per campaign, comparing its threshold with the default."""
    return campaigns.summarise_scores(
        _score_campaign_rows(spark, data_dir, model),
        read_table(spark, data_dir, "campaigns"),
    )


def campaign_outreach_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Scorer | None = None,
) -> DataFrame:
    """List each campaign's flagged customers, deduplicated and ranked by risk; write them partitioned by campaign."""
    outreach_df = campaigns.build_outreach_list(
        _score_campaign_rows(spark, data_dir, model)
    )
    with publish(spark, output_dir, "outreach") as path:
        outreach_df.sortWithinPartitions("campaign_id", "priority").write.partitionBy(
            "campaign_id"
        ).parquet(path)
    return outreach_df


def campaign_hit_rates(
    spark: SparkSession, data_dir: str, model: Scorer | None = None
) -> DataFrame:
    """Evaluate each campaign's predictions against actual churn, including false positives and false negatives."""
    labels = extract_customer_labels(read_table(spark, data_dir, "subscribers"))
    return campaigns.compute_hit_rates(
        _score_campaign_rows(spark, data_dir, model), labels
    )


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, model: Scorer | None = None
) -> DataFrame:
    """Estimate the number of distinct customers scored and flagged per campaign and month."""
    return campaigns.estimate_monthly_reach(
        _score_campaign_rows(spark, data_dir, model)
    )


def _unused_name(name: str, existing_names: list[str]) -> str:
    return (
        _unused_name(f"scoring_{name}", existing_names)
        if name in existing_names
        else name
    )


def _score_campaign_rows(
    spark: SparkSession, data_dir: str, model: Scorer | None
) -> DataFrame:
    rows = inputs.campaign_rows(spark, data_dir)
    return campaigns.score_campaigns(
        rows, *_read_campaigns_and_models(spark, data_dir), model=model
    )


def _read_campaigns_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "campaigns"), read_table(
        spark, data_dir, "saved_models"
    )

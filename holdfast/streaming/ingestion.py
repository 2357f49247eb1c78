"""Streaming ingestion of CSV deliveries as they are listed in ``extract_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date

from holdfast.operators import deliveries
from holdfast.session import checkpoint, run_concurrently
from holdfast.sources.outputs import VersionedFolder, resolve_output_folder
from holdfast.sources.tables import read_table, stream_table
from holdfast.streaming.sinks import Pace, run_batches

_COUNT_COLUMNS = ("n_files", "n_accepted", "n_refused", "n_rows", "n_missing")
_DAILY_SCHEMA = "feed string, export_day date, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


def stream_ingest_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate and ingest each new file, and return file and row counts per feed and export day.

    Each micro-batch atomically commits its raw-zone ``rows``, its ``refused_files`` and its partial
    ``daily`` counts.
    """
    raw_zone = VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, "raw_zone_stream")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = checkpoint(batch_df)
        lines_df = read_table(spark, data_dir, "extract_lines", deliveries.LINE_KEY)
        validated = deliveries.Deliveries.judge(
            files_df, deliveries.prune_lines(files_df, lines_df)
        )
        with raw_zone.append(batch_id) as folder:
            run_concurrently(
                spark,
                lambda: deliveries.extract_raw_customers(validated).write.parquet(
                    f"{folder}/rows"
                ),
                lambda: validated.refused().write.parquet(f"{folder}/refused_files"),
                lambda: _daily_counts(validated).write.parquet(f"{folder}/daily"),
            )

    run_batches(
        stream_table(spark, data_dir, "extract_files", pace.files_per_batch),
        raw_zone,
        process_batch,
        pace,
    )
    daily_groups = raw_zone.read_all("daily", _DAILY_SCHEMA).groupBy(
        "feed", "export_day"
    )
    return daily_groups.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    )


def _daily_counts(validated: deliveries.Deliveries) -> DataFrame:
    is_accepted = col("outcome") == deliveries.OK
    audit_df = deliveries.audit_deliveries(validated, keep=["feed", "exported_at"])
    return audit_df.groupBy("feed", to_date("exported_at").alias("export_day")).agg(
        count("*").alias("n_files"),
        count_if(is_accepted).alias("n_accepted"),
        count_if(~is_accepted).alias("n_refused"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
    )

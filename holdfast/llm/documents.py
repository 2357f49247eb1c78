"""Helpers for reading corpus tables and applying keep/drop decisions to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    xxhash64,
)

from holdfast.operators.joins import lookup
from holdfast.operators.ordering import get_max_row_per_key
from holdfast.session import stage_as_parquet
from holdfast.sources.tables import read_with_stored_schema, spread, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table in ``data_dir``, repartitioning it if it is a single small file."""
    return spread(
        read_with_stored_schema(spark, data_dir, "documents"),
        table_path(data_dir, "documents"),
        ["doc_id"],
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a join key from the id and text hash, matching decisions to documents even with null or duplicate ids."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as empty."""
    # Most runs are already a single space, and not matching those is several times faster.
    return regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\t-\r]", " ")


def filter_retained_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, which must have a ``row_key`` for every row.

    Only keys with dropped rows are joined, so texts are not shuffled as long as there are few such keys.
    When one of several rows with the same id and text is kept, the row whose JSON sorts last is returned.
    """
    outcomes = decisions.groupBy("row_key").agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    )
    keys_with_drops = stage_as_parquet(
        outcomes.filter(~col("all_stay")).drop("all_stay")
    )
    flagged = lookup(
        docs.select(row_key(), struct("*").alias("row")), keys_with_drops, "row_key"
    )
    retained = flagged.filter(isnull("one_stays")).select("row")
    if not keys_with_drops.filter("one_stays").isEmpty():
        duplicates = flagged.filter("one_stays").select("row_key", "row")
        retained = retained.union(
            get_max_row_per_key(duplicates, ["row_key"], [to_json("row")]).select("row")
        )
    return retained.select("row.*")

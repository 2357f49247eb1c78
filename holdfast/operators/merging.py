"""Merging delivered rows into the customer table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnull, lit, max_by, struct, when

from holdfast.schema import CUSTOMER_COLUMNS, CUSTOMER_ID, FEATURES, LABEL

# Row lineage, in order of precedence. These columns are null for rows from the base table.
LINEAGE_COLUMNS = ("exported_at", "file_id", "line_no")


def to_customer_table(base_df: DataFrame) -> DataFrame:
    """Raw customers in the layout of the customer table, as rows that any delivery replaces."""
    return base_df.select(*CUSTOMER_COLUMNS, lit(True).alias("in_base"))


def upsert_customers(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert rows, keeping each customer's latest record by export time, then file ID and line number.

    Each row retains its lineage, so files can be merged late, repeatedly or out of order. The merge
    is a single aggregation, which also deduplicates rows.
    """
    union_df = target_df.unionByName(
        updates_df.withColumn("in_base", lit(False)), allowMissingColumns=True
    )
    latest_record = max_by(
        struct(*LINEAGE_COLUMNS, *FEATURES, LABEL), struct(*LINEAGE_COLUMNS)
    )
    merged_df = union_df.groupBy(CUSTOMER_ID).agg(
        bool_or("in_base").alias("in_base"), latest_record.alias("winner")
    )
    return merged_df.select(CUSTOMER_ID, "in_base", "winner.*")


def with_change_type(customers_df: DataFrame) -> DataFrame:
    """The customer table, saying of each customer whether deliveries kept, updated or added them."""
    change_type = (
        when(isnull("file_id"), "kept")
        .when(col("in_base"), "updated")
        .otherwise("inserted")
    )
    return customers_df.select(
        CUSTOMER_ID,
        change_type.alias("change_kind"),
        "file_id",
        "line_no",
        *FEATURES,
        LABEL
    )

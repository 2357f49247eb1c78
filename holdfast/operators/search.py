"""Embed a small sorted table as a literal in the query plan, so each row can search it without a join."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, struct, to_json, when
from pyspark.sql.types import ArrayType, StructType

from holdfast.operators.projection import with_pushdown_barrier

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SortedRows:
    """A table's rows as JSON ``entries``, sorted by all columns with nulls first."""

    entries: Sequence[str]
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame) -> "SortedRows":
        """Sort ``df`` and collect it to the driver. The caller must bound its row count."""
        json_rows = (
            df.orderBy(*df.columns)
            .select(to_json(struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS))
            .collect()
        )
        return cls([entry for (entry,) in json_rows], df.schema)

    def column(self, name: str) -> Column:
        """Return all values of the given column as an array."""
        return self._array(self.entries)[name]

    def count_leading(
        self, df: DataFrame, output_column: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the number of entries matching ``predicate``, which must be true only for a prefix of the entries.

        A binary search finds the count bit by bit. Each step is a projection, since lambdas do not support
        codegen, and embeds only the entries it can reach, so each entry appears once in the plan.
        """
        high_bits = col(output_column)
        result_df = df.withColumn(output_column, lit(0))
        for bit in reversed(range(len(self.entries).bit_length())):
            midpoint = get(
                self._array(self.entries[2**bit - 1 :: 2 ** (bit + 1)]), high_bits
            )
            result_df = result_df.withColumn(
                output_column, 2 * high_bits + when(predicate(midpoint), 1).otherwise(0)
            )
        return with_pushdown_barrier(result_df, output_column, col(output_column))

    def _array(self, entries: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(entries)}]"),
            ArrayType(self.schema),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )

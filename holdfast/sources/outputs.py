"""Versioned job outputs with atomic commits.

A job writes regular Spark output to a new version folder, then commits it by creating an empty
marker file. Readers only see committed versions, so an interrupted job leaves the previous output
usable, a rerun supersedes it without deleting anything, and no atomic rename is required::

    <output>/v00000000-3fa85f64/...          data files for one run or micro-batch
    <output>/_committed/v00000000/3fa85f64   commit marker

Versions are numbered consecutively from 0 and markers are looked up by name, which avoids a full
listing. For incremental outputs, every 16th version also compacts the last 16, every 256th the last
256, and so on. This keeps both the rewrites per row and the folders per read logarithmic.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import LongType, StructField, StructType

from holdfast.errors import ConcurrentWriteError, NotFoundError
from holdfast.session import new_folder
from holdfast.sources import filesystem

_VERSION = "_version"
_MERGED = "merged"
_MERGE_EVERY = 16


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or new_folder(spark, job)


@dataclass(frozen=True)
class VersionedFolder:
    """A sequence of committed output versions. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def version(self, number: int) -> str | None:
        """Return the folder for version ``number``, or ``None`` if it is not committed."""
        markers = filesystem.list_names(
            self.spark, f"{self.path}/_committed/v{number:08d}"
        )
        return f"{self.path}/v{number:08d}-{markers[0]}" if markers else None

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been committed."""
        upper_bound = 1
        while self.version(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda number: not self.version(number),
        )

    def latest(self) -> str:
        """Return the latest version's folder, which holds the current data of a full-refresh output."""
        n_versions = self.next_number()
        if not n_versions:
            raise NotFoundError(f"Committed output not found in {self.path}")
        return self.version(n_versions - 1)

    def read_all(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table across all versions written by :meth:`append`.

        Return an empty DataFrame if there are no versions yet and ``schema`` is given.
        """
        return self.read_parts(
            [f"{folder}/{table}" for folder in self._appended(0, self.next_number())],
            schema,
        )

    def read_parts(
        self, paths: Sequence[str], schema: StructType | str | None
    ) -> DataFrame:
        """Read the given Parquet folders of this output as a single DataFrame."""
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*paths)
        if not paths:
            raise NotFoundError(f"Committed output not found in {self.path}")
        return self.spark.read.parquet(*paths)

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block exits without an error."""
        number = self.next_number() if number is None else number
        attempt_id = uuid4().hex[:8]
        yield f"{self.path}/v{number:08d}-{attempt_id}"
        if self.version(number):
            raise ConcurrentWriteError(
                f"Version {number} of {self.path} was written by another job."
            )
        filesystem.create_file(
            self.spark, f"{self.path}/_committed/v{number:08d}/{attempt_id}"
        )

    @contextmanager
    def append(self, number: int | None = None) -> Iterator[str]:
        """Yield a :meth:`new_version` folder for appending to Parquet tables, one per subfolder; compact when due."""
        number = self.next_number() if number is None else number
        with self.new_version(number) as folder:
            yield folder
            paths_to_compact = self._appended(_first_merged_version(number), number)
            for table in (
                filesystem.list_names(self.spark, folder) if paths_to_compact else ()
            ):
                df = self.spark.read.parquet(
                    *(f"{path}/{table}" for path in (*paths_to_compact, folder))
                )
                df.write.parquet(f"{folder}/{_MERGED}/{table}")

    def _appended(self, start: int, end: int) -> list[str]:
        """Return the folders covering versions ``[start, end)``, using compacted data where available."""
        return [
            (
                self.version(number)
                if _first_merged_version(number) == number
                else f"{self.version(number)}/{_MERGED}"
            )
            for number in _covering_versions(start, end)
        ]


@contextmanager
def publish(
    spark: SparkSession, output_dir: str | None, job: str = "output"
) -> Iterator[str]:
    """Yield a folder whose contents atomically replace the job's previous output on success."""
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, job)
    ).new_version() as folder:
        yield folder


def get_latest_committed_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the folder of the latest committed version in ``output_dir``."""
    return VersionedFolder(spark, output_dir).latest()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row for each key.

    An upsert writes only the changed rows, merged with any earlier versions due for compaction.
    This bounds both the number of folders to read and the rows to deduplicate per key.
    """

    folder: VersionedFolder
    keys: Sequence[str]

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Upsert ``rows`` as the next version. Keys must be unique within ``rows``."""
        number = self.folder.next_number() if number is None else number
        rows = rows.withColumn(_VERSION, lit(number).cast("long"))
        if paths_to_compact := self._parts(_first_merged_version(number), number):
            rows = self._newest(
                rows.unionByName(self.folder.read_parts(paths_to_compact, rows.schema))
            )
        with self.folder.new_version(number) as path:
            rows.write.parquet(path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if there are no versions and ``schema`` is given."""
        paths = self._parts(0, self.folder.next_number())
        df = self.folder.read_parts(
            paths, schema and StructType([*schema, StructField(_VERSION, LongType())])
        )
        return (self._newest(df) if len(paths) > 1 else df).drop(_VERSION)

    def _parts(self, start: int, end: int) -> list[str]:
        return [
            self.folder.version(number) for number in _covering_versions(start, end)
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")


def _first_merged_version(number: int) -> int:
    """Return the earliest version compacted into version ``number``, or ``number`` itself if there is none."""
    n_merged = 1
    while (number + 1) % (n_merged * _MERGE_EVERY) == 0:
        n_merged *= _MERGE_EVERY
    return number + 1 - n_merged


def _covering_versions(start: int, end: int) -> Iterator[int]:
    """Yield the minimal set of versions containing the data of versions ``[start, end)``, newest first."""
    while end > start:
        yield end - 1
        end = _first_merged_version(end - 1)

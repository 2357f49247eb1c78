"""Read and write customer CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    every,
    explode,
    get,
    input_file_block_start,
    input_file_name,
    isnan,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from holdfast.errors import InvalidInputError
from holdfast.functions.csv_fields import (
    inferred_type,
    is_well_quoted,
    null_if_missing,
    split_record,
)
from holdfast.functions.numbers import decimal_value, parse_integer
from holdfast.functions.text import column, standardise_column_name
from holdfast.operators.deliveries import LINE_KEY, MALFORMED, Deliveries
from holdfast.operators.joins import lookup
from holdfast.operators.ordering import with_row_number
from holdfast.schema import CUSTOMER_ID, TEXT_FEATURES
from holdfast.session import checkpoint, stage_as_parquet
from holdfast.sources import filesystem
from holdfast.sources.tables import load

# Integer columns use the first of these types that fits every value; otherwise they remain strings.
_INTEGER_TYPES = ("long", "decimal(38, 0)")

# Limit file size, because multiline CSV is not splittable and each file is read by a single task.
_ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default, the reader treats NUL characters inside quotes as escapes and drops them.
_READ_OPTIONS = _CSV_OPTIONS | {"charToEscapeQuoteEscaping": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header to a new folder, doubling embedded quotes and writing NaN as empty."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    cleaned_df = df.withColumns(
        {name: when(~isnan(column(name)), column(name)) for name in float_columns}
    )
    cleaned_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, lineSep="\n"
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Only empty fields become null, so the string ``NA`` is preserved."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .csv(path, multiLine=True, lineSep="\n", mode="FAILFAST")
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, inferring types from all values.

    Common null markers and missing trailing fields become null. IDs remain strings to preserve
    leading zeros. Malformed records are never skipped or repaired: invalid quoting or extra fields
    raise an error with the file and line number. Files are read in parallel blocks even if they contain
    quoted line breaks, and the parsed fields are staged as Parquet to avoid reparsing in later passes.
    """
    validated = Deliveries.judge(*read_deliveries(spark, path), required=())
    require_well_formed(validated)
    headers = (
        validated.accepted()
        .groupBy("names")
        .agg(F.min("file_path").alias("file_path"))
        .take(2)
    )
    if not headers:
        raise InvalidInputError(f"There are zero rows in {path}.")
    if len(headers) > 1:
        raise InvalidInputError(
            f"{headers[0].file_path} and {headers[1].file_path} have different headers."
        )

    names = {
        f"_c{index}": name or f"_c{index}"
        for index, name in enumerate(headers[0].names)
    }
    field_exprs = (
        null_if_missing(get("fields", index)).alias(field)
        for index, field in enumerate(names)
    )
    fields_df = stage_as_parquet(validated.data_lines().select(*LINE_KEY, *field_exprs))
    string_columns = (CUSTOMER_ID, *TEXT_FEATURES)
    columns_to_infer = [
        field
        for field, name in names.items()
        if standardise_column_name(name) not in string_columns
    ]
    # Catalyst eliminates the sort when row order cannot affect the result, e.g. below an aggregate.
    sorted_df = fields_df.orderBy(*LINE_KEY).drop(*LINE_KEY)
    return sorted_df.withColumns(
        _infer_numeric_columns(fields_df, columns_to_infer)
    ).toDF(*names.values())


def require_well_formed(validated: Deliveries) -> None:
    """Raise on the first record with invalid quoting or more fields than its header, reporting its file and line."""
    malformed_file = (
        validated.verdicts.filter(col("outcome") == MALFORMED)
        .orderBy("file_path")
        .first()
    )
    if malformed_file is None:
        return
    lines_df = validated.lines.filter(col("file_id") == malformed_file.file_id)
    counts_df = lines_df.select(
        "line_no", array_size(split_record(col("line_text"))).alias("n_fields")
    )
    n_expected = (
        counts_df.filter(col("line_no") == malformed_file.header_line_no)
        .first()
        .n_fields
    )
    line_no, n_fields = (
        counts_df.filter(isnull("n_fields") | (col("n_fields") > n_expected))
        .orderBy("line_no")
        .first()
    )
    reason = (
        "bad quoting"
        if n_fields is None
        else f"{n_fields} fields, but its header has {n_expected}"
    )
    raise InvalidInputError(
        f"Line {line_no} of {malformed_file.file_path} has {reason}."
    )


def read_deliveries(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a file, or a folder of files that each have their own header, into ``(files, lines)`` DataFrames.

    ``file_id`` is a hash of the path, so it is stable across runs. Large files are read in
    parallel blocks.
    """
    text_df = load(
        spark.read.format("text").options(lineSep="\n", recursiveFileLookup=True), path
    )
    files_df = filesystem.input_files(text_df)
    raw_lines_df = checkpoint(
        text_df.select(
            xxhash64(input_file_name()).alias("file_id"),
            input_file_block_start().alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    records_df = _merge_multiline_records(_add_line_numbers(raw_lines_df))
    stripped_df = records_df.withColumn(
        "line_text", regexp_replace("line_text", r"\r\z", "")
    )
    return (
        files_df.select(xxhash64("file_path").alias("file_id"), "file_path"),
        stripped_df,
    )


def _infer_numeric_columns(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Return a cast for each of ``columns`` that contains only numbers, using a type that fits all its values."""
    if not columns:
        return {}

    def profile_column(field: Column) -> Column:
        fits_type = (
            every(parse_integer(field, data_type).isNotNull())
            for data_type in _INTEGER_TYPES
        )
        return struct(inferred_type(field), array(*fits_type))

    casts = {}
    for name, (type_name, fits_type) in zip(
        columns, df.agg(*(profile_column(col(name)) for name in columns)).first()
    ):
        if type_name == "float":
            casts[name] = decimal_value(col(name))
        elif any(fits_type):
            casts[name] = parse_integer(
                col(name), _INTEGER_TYPES[fits_type.index(True)]
            )
    return casts


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file. Relies on positions being consecutive within a block."""
    blocks_df = lines_df.groupBy("file_id", "block").agg(
        count("*").alias("n_lines"), F.max("position").alias("last")
    )
    block_key = concat_ws("/", "file_id", "block").alias("block_key")
    last_line_no = F.sum("n_lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets_df = checkpoint(
        blocks_df.select(block_key, (last_line_no - col("last")).alias("offset"))
    )
    joined_df = lookup(
        lines_df.select("*", block_key), offsets_df, "block_key", "inner"
    )
    return joined_df.select(
        "file_id", (col("position") + col("offset")).alias("line_no"), "line_text"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records that contain quoted line breaks.

    A multiline record starts and ends on lines with an odd number of quotes, so those lines are paired
    in order within each file. A pair is merged only if it correctly opens and closes a quoted field. This
    stops two stray quotes from merging all the lines between them; they remain separate malformed lines.
    """
    unbalanced_df = lines_df.filter(
        ~col("line_text").rlike(r'\A[^"]*+(?:"[^"]*+"[^"]*+)*+\z')
    )
    if unbalanced_df.isEmpty():
        return lines_df
    quote = lit('"')
    text = regexp_replace("line_text", r"\r\z", "")
    boundaries_df = unbalanced_df.withColumns(
        {
            "opens": is_well_quoted(concat(text, quote)),
            "closes": is_well_quoted(concat(quote, text)),
        }
    )
    spans_df = checkpoint(
        with_row_number(
            boundaries_df.drop("line_text"), ["file_id"], ["line_no"], "quote_no"
        )
        .filter("if(quote_no % 2 = 1, opens, closes)")
        .groupBy("file_id", ceil(col("quote_no") / 2))
        .agg(F.min("line_no").alias("start"), F.max("line_no").alias("end"))
    )
    line_key = concat_ws("/", "file_id", "line_no").alias("line_key")
    span_lines_df = spans_df.withColumn(
        "line_no", explode(sequence("start", "end"))
    ).select(line_key, "start")
    tagged_df = lookup(lines_df.select("*", line_key), span_lines_df, "line_key")
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_df = (
        tagged_df.dropna(subset=["start"])
        .groupBy("file_id", "start")
        .agg(array_join(sorted_lines, "\n"))
    )
    return checkpoint(
        tagged_df.filter(isnull("start")).select(lines_df.columns).union(merged_df)
    )

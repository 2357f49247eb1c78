"""Profile a raw table before cleaning: missing values, distributions, categories and class balance.

Unpartitioned windows are used only on small inputs: a preview, or one row per column or class.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    greatest,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
    stddev_pop,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructField

from holdfast.functions.numbers import as_number, safe_divide, round_half_even
from holdfast.functions.text import column, is_blank, quoted, string_array_literal
from holdfast.operators.cleaning import split_columns_by_type, parse_label
from holdfast.operators.statistics import (
    QUARTILES,
    describe_numeric_counts,
    unpivot_columns,
    describe_text_counts,
    pad_value_counts,
)
from holdfast.schema import LABEL, NUMERIC_FEATURES
from holdfast.session import (
    checkpoint,
    create_local_dataframe,
    run_concurrently,
    stage_as_parquet,
)

CONTINUOUS_FEATURES = ("tenure", "monthlycharges", "totalcharges")

# Thresholds for reporting a profiling finding.
HIGH_MISSING_PCT = 20
HIGH_SKEW = 1
HIGH_CARDINALITY = 20
HIGH_CORRELATION = 0.8
LOW_CHURN_RATE_PCT = 30
MODERATE_IMBALANCE, SEVERE_IMBALANCE = 3, 10

WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9
_WHISKER_COLUMNS = ("whisker_low", "whisker_high", "n_low_outliers", "n_high_outliers")
# Partial results are pre-aggregated into this many buckets so that no single task receives them all.
_N_HASH_BUCKETS = 1024
_KIND_BY_TYPE = {IntegralType: "integer", FractionalType: "float", StringType: "text"}


@dataclass(frozen=True)
class Values:
    """A raw table's numeric features and text columns in long format: ``churn, column_name, value`` and a count ``n``."""

    numbers: DataFrame
    texts: DataFrame
    text_columns: Sequence[str]

    @classmethod
    def of(cls, raw: DataFrame) -> "Values":
        """Lazily unpivot to one row per cell. Cheapest for a single report, but each use rescans ``raw``."""
        _, text_cols = split_columns_by_type(raw)
        typed_df = _select_numeric_features(raw, NUMERIC_FEATURES, _label_column(raw))
        numeric_df = unpivot_columns(typed_df, NUMERIC_FEATURES, [LABEL])
        text_df = unpivot_columns(
            raw.withColumn(LABEL, _label_column(raw)), text_cols, [LABEL]
        )
        return cls(
            numeric_df.withColumn("n", lit(1)),
            text_df.withColumn("n", lit(1)),
            text_cols,
        )

    @classmethod
    def counted(cls, raw: DataFrame) -> "Values":
        """Compute value counts in one scan and materialize them for reuse across reports."""

        def build_cell_struct(
            name: str, number: Column | None = None, text: Column | None = None
        ) -> Column:
            cell = struct(lit(name), lit(text is None), lit(number), lit(text))
            return cell.cast(
                "struct<column_name string, is_number boolean, number double, text string>"
            )

        _, text_cols = split_columns_by_type(raw)
        cells = [
            build_cell_struct(name, number=as_number(raw.schema[name]))
            for name in NUMERIC_FEATURES
        ]
        cells += [build_cell_struct(name, text=column(name)) for name in text_cols]
        unpivoted_df = raw.select(_label_column(raw), inline(array(*cells)))
        counts_df = stage_as_parquet(
            unpivoted_df.groupBy(unpivoted_df.columns).agg(count("*").alias("n"))
        )
        numeric_df = counts_df.filter("is_number").selectExpr(
            LABEL, "column_name", "number AS value", "n"
        )
        return cls(
            numeric_df,
            counts_df.filter("NOT is_number").selectExpr(
                LABEL, "column_name", "text AS value", "n"
            ),
            text_cols,
        )

    def present(self, features: Sequence[str]) -> DataFrame:
        """Return the rows of ``numbers`` for ``features``, excluding null values."""
        return self.numbers.filter(
            col("column_name").isin(*features) & isnotnull("value")
        )


def dataset_summary(raw: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_cols``, ``n_missing``, ``churn_rate_pct`` and ``source_columns``.

    The churn rate is computed over labelled rows, and is null if there is no label column.
    """
    labels = [
        parse_label(field) for field in raw.schema if field.name.lower() == LABEL
    ] or [lit(None)]
    return raw.agg(
        count("*").alias("n_rows"),
        lit(len(raw.columns)).alias("n_cols"),
        sum(count_if(_is_null(field)) for field in raw.schema).alias("n_missing"),
        round_half_even(100 * avg(labels[0]), 2).alias("churn_rate_pct"),
        string_array_literal(raw.columns).alias("source_columns"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return each column's type, null/NaN count and blank string count, computed in one pass."""
    count_exprs = []
    for column_no, field in enumerate(raw.schema, 1):
        n_blank = (
            count_if(is_blank(column(field.name)))
            if _column_kind(field) == "text"
            else lit(0).cast("long")
        )
        count_exprs += [
            count_if(_is_null(field)).alias(f"null_{column_no}"),
            n_blank.alias(f"blank_{column_no}"),
        ]
    stack_args = ", ".join(
        f"{column_no}, null_{column_no}, blank_{column_no}"
        for column_no in range(1, len(raw.columns) + 1)
    )
    column_counts_df = raw.agg(count("*").alias("n_rows"), *count_exprs).selectExpr(
        "n_rows",
        f"stack({len(raw.columns)}, {stack_args}) AS (column_no, n_null, n_blank)",
    )
    return column_counts_df.select(
        try_element_at(string_array_literal(raw.columns), "column_no").alias(
            "column_name"
        ),
        "column_no",
        try_element_at(
            string_array_literal(map(_column_kind, raw.schema)), "column_no"
        ).alias("column_kind"),
        (col("n_rows") - col("n_null")).alias("n_present"),
        "n_null",
        "n_blank",
        round_half_even(safe_divide(100 * col("n_null"), "n_rows"), 2).alias(
            "missing_pct"
        ),
        F.row_number()
        .over(Window.orderBy(desc("n_null"), "column_no"))
        .alias("missing_rank"),
    )


def describe_numeric(values: Values) -> DataFrame:
    """Return the exact count, mean, sample standard deviation, range, quartiles and bias-corrected skewness per feature."""
    n = col("n_values").cast("double")
    sum_squares = col("squares")
    skew = col("cubes") / F.pow(sum_squares, 1.5) * n * sqrt(n - 1) / (n - 2)
    return describe_numeric_counts(
        _sum_value_counts(values.numbers), NUMERIC_FEATURES, quantiles=QUARTILES
    ).select(
        col("column_name").alias("feature"),
        "n_values",
        "mean",
        when(n >= 2, sqrt(sum_squares / (n - 1))).alias("std"),
        "minimum",
        *QUARTILES,
        "maximum",
        when(n < 3, None)
        .when(F.pow(sum_squares, 1.5) == 0, 0.0)
        .otherwise(skew)
        .alias("skew"),
    )


def approximate_quantiles(
    raw: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles from tree-aggregated sketches, with a relative rank error of at most ``relative_error``."""
    numeric_df = _select_numeric_features(raw, features)
    n_values, estimates = run_concurrently(
        raw.sparkSession,
        lambda: numeric_df.agg(*(count(quoted(name)) for name in features)).first(),
        lambda: numeric_df.approxQuantile(
            list(features),
            [percentile / 100 for percentile in percentiles],
            relative_error,
        ),
    )
    rows = [
        (feature, percentile, n, estimate)
        for feature, n, feature_estimates in zip(features, n_values, estimates)
        for percentile, estimate in zip(percentiles, feature_estimates)
    ]
    return create_local_dataframe(
        raw.sparkSession,
        rows,
        "feature string, quantile_pct int, n_values bigint, estimate double",
    )


def histograms(
    values: Values, features: Sequence[str] = CONTINUOUS_FEATURES, n_bins: int = 30
) -> DataFrame:
    """Count values in equal-width bins between each feature's minimum and maximum, including empty bins."""
    non_null_df = values.present(features)
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = checkpoint(
        non_null_df.groupBy("column_name").agg(
            (F.min("value") - padding).alias("lo"),
            (F.max("value") + padding).alias("hi"),
        )
    )
    lo = col("lo")
    width = col("hi") - col("lo")
    bin_no = col("bin_no")
    position = least(try_divide((col("value") - lo) * n_bins, width), lit(n_bins - 1))
    # Safe to broadcast: there is only one range per feature.
    binned_df = non_null_df.join(broadcast(ranges_df), "column_name").withColumn(
        "bin_no", position.cast("int")
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(n_bins - 1)))
    )
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(col("column_name").alias("feature"), "bin_no", "lo", "hi")
        .agg(
            (lo + bin_no * width / n_bins).alias("bin_start"),
            (lo + (bin_no + 1) * width / n_bins).alias("bin_end"),
            _count_where(isnotnull("value")).alias("n_values"),
        )
        .drop("lo", "hi")
    )


def boxplots(
    values: Values, features: Sequence[str] = CONTINUOUS_FEATURES
) -> DataFrame:
    """Return exact quartiles, whiskers and outlier counts for each feature and class."""
    labelled_df = values.present(features).dropna(subset=[LABEL])
    join_keys = ["column_name", LABEL]
    quartiles_df = describe_numeric_counts(
        _sum_value_counts(labelled_df, LABEL), features, [LABEL], QUARTILES
    ).select(*join_keys, *QUARTILES)

    value = col("value")
    q25 = col("q25")
    q75 = col("q75")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q75 - q25)
    is_low = value < q25 - fence_offset - _FENCE_TOLERANCE
    is_high = value > q75 + fence_offset + _FENCE_TOLERANCE
    inlier = when(~is_low & ~is_high, value)
    return (
        # Safe to broadcast: there are only two rows of quartiles per feature.
        labelled_df.join(broadcast(quartiles_df), join_keys)
        .groupBy(col("column_name").alias("feature"), LABEL, *QUARTILES)
        .agg(
            F.sum("n").alias("n_values"),
            least(F.min(inlier), q25).alias("whisker_low"),
            greatest(F.max(inlier), q75).alias("whisker_high"),
            _count_where(is_low).alias("n_low_outliers"),
            _count_where(is_high).alias("n_high_outliers"),
        )
        .select("feature", LABEL, "n_values", *QUARTILES, *_WHISKER_COLUMNS)
    )


def correlations(
    raw: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return the Pearson correlation of each feature pair, using rows where both values are non-null."""
    pairs = [(second, first) for first, second in combinations(features, 2)]
    stack_args = ", ".join(
        f"{pair_no}, {quoted(a)}, {quoted(b)}" for pair_no, (a, b) in enumerate(pairs)
    )
    pair_values_df = (
        _select_numeric_features(raw, features)
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)")
        .dropna()
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    correlations_df = pair_values_df.groupBy("pair_no").agg(
        count("*").alias("n_pairs"), when(has_variance, pearson).alias("correlation")
    )

    numbered_pairs = [(pair_no, *pair) for pair_no, pair in enumerate(pairs)]
    pair_names_df = create_local_dataframe(
        raw.sparkSession,
        numbered_pairs,
        "pair_no int, feature_a string, feature_b string",
    )
    return (
        pair_names_df.join(correlations_df, "pair_no", "left")
        .withColumn("is_redundant", F.abs("correlation") > HIGH_CORRELATION)
        .fillna({"n_pairs": 0, "is_redundant": False})
        .drop("pair_no")
    )


def categorical_summary(values: Values) -> DataFrame:
    """Return each text column's distinct count and mode, with the mode's count and percentage."""
    column_position = array_position(
        string_array_literal(values.text_columns), col("column_name")
    )
    return describe_text_counts(
        pad_value_counts(_sum_value_counts(values.texts), values.text_columns)
    ).select(
        "column_name",
        "n_distinct",
        coalesce("mode", lit("N/A")).alias("top_value"),
        col("mode_count").alias("top_count"),
        round_half_even(try_divide(100 * col("mode_count"), "n_values"), 1).alias(
            "top_pct"
        ),
        F.row_number()
        .over(Window.orderBy(desc("n_distinct"), column_position))
        .alias("place"),
    )


def approximate_cardinality(raw: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct count of each text column, shuffling only sketches.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest hashes. It is exact up to that many
    distinct values, has under 1% error beyond that, and is unaffected by row order or duplicates.
    """
    _, text_cols = split_columns_by_type(raw)

    def build_sketch(name: str) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        sketch = theta_sketch_agg(
            when(isnotnull(quoted(name)), xxhash64(quoted(name))), sketch_bits
        )
        return struct(count(quoted(name)).alias("n"), sketch.alias("sketch")).alias(
            name
        )

    def merge_sketches(name: str) -> Column:
        estimate = theta_sketch_estimate(
            theta_union_agg(f"{quoted(name)}.sketch", sketch_bits)
        )
        return struct(lit(name), coalesce(F.sum(f"{quoted(name)}.n"), lit(0)), estimate)

    partial_sketches_df = (
        raw.withColumn("_lane", spark_partition_id() % _N_HASH_BUCKETS)
        .groupBy("_lane")
        .agg(*map(build_sketch, text_cols))
    )
    estimates_df = partial_sketches_df.agg(
        array(*map(merge_sketches, text_cols)).alias("estimates")
    ).select(inline("estimates").alias("column_name", "n_present", "approx_distinct"))
    return estimates_df.withColumn(
        "high_cardinality", col("approx_distinct") > HIGH_CARDINALITY
    )


def category_by_churn(values: Values, max_categories: int = 6) -> DataFrame:
    """Count churned and retained customers for each category of the low-cardinality text columns."""
    # Prefilter by approximate distinct count to avoid shuffling IDs and free text, then apply the exact limit.
    approx_counts = (
        values.texts.groupBy("column_name")
        .agg(approx_count_distinct("value"))
        .collect()
    )
    candidate_cols = [
        name for name, estimate in approx_counts if estimate <= 2 * max_categories + 2
    ]

    label = col(LABEL)
    counts_df = (
        values.texts.filter(col("column_name").isin(candidate_cols))
        .dropna(subset=["value"])
        .groupBy("column_name", col("value").alias("category"))
        .agg(
            _count_where(label == 1).alias("n_churned"),
            _count_where(label == 0).alias("n_stayed"),
            _count_where(label.isNull()).alias("n_unlabelled"),
            avg(label).alias("churn_rate"),
        )
    )
    n_categories = count("*").over(Window.partitionBy("column_name"))
    return (
        counts_df.withColumn("_n", n_categories)
        .filter(col("_n") <= max_categories)
        .drop("_n")
    )


def class_balance(raw: DataFrame) -> DataFrame:
    """Return the row count and percentage of each class, and the severity of the class imbalance."""
    return _compute_class_balance(raw.select(_label_column(raw), lit(1).alias("n")))


def counted_class_balance(values: Values) -> DataFrame:
    """Compute :func:`class_balance` from one feature's value counts, which cover each source row exactly once."""
    return _compute_class_balance(
        values.numbers.filter(col("column_name") == NUMERIC_FEATURES[0])
    )


def _compute_class_balance(labels_df: DataFrame) -> DataFrame:
    class_counts_df = (
        labels_df.dropna(subset=[LABEL]).groupBy(LABEL).agg(F.sum("n").alias("n_rows"))
    )
    global_window = Window.partitionBy()
    imbalance = F.max("n_rows").over(global_window) / F.min("n_rows").over(
        global_window
    )
    severity = when(imbalance < MODERATE_IMBALANCE, "mild").when(
        imbalance < SEVERE_IMBALANCE, "moderate"
    )
    return class_counts_df.withColumns(
        {
            "class_pct": round_half_even(
                100 * col("n_rows") / F.sum("n_rows").over(global_window), 2
            ),
            "imbalance_ratio": imbalance,
            "verdict": severity.otherwise("severe"),
        }
    )


def checklist(
    column_profile_df: DataFrame,
    numeric_stats_df: DataFrame,
    category_stats_df: DataFrame,
    class_balance_df: DataFrame,
) -> DataFrame:
    """Return the data quality findings relevant to modelling.

    Takes the results of :func:`profile_columns`, :func:`describe_numeric`,
    :func:`categorical_summary` and :func:`class_balance`.
    """
    measure = col("measure")
    missing_pct = safe_divide(100 * col("n_null"), col("n_null") + col("n_present"))
    churn_pct = safe_divide(100 * F.sum(col("n_rows") * col(LABEL)), F.sum("n_rows"))
    checks = {
        "missing": (
            column_profile_df.select("column_name", missing_pct),
            when(measure > HIGH_MISSING_PCT, "high_missing").otherwise("ok"),
        ),
        "blank": (
            column_profile_df.filter(col("column_name") == "totalcharges").select(
                "column_name", "n_blank"
            ),
            when(measure > 0, "hidden_nulls").otherwise("ok"),
        ),
        "skew": (
            numeric_stats_df.select("feature", "skew"),
            when(measure > HIGH_SKEW, "right_skewed")
            .when(measure < -HIGH_SKEW, "left_skewed")
            .otherwise("normal"),
        ),
        "cardinality": (
            category_stats_df.select("column_name", "n_distinct"),
            when(measure > HIGH_CARDINALITY, "high_cardinality")
            .when(measure == 2, "binary")
            .otherwise("one_hot"),
        ),
        "imbalance": (
            class_balance_df.agg(lit(LABEL), churn_pct),
            when(measure < LOW_CHURN_RATE_PCT, "use_class_weights").otherwise(
                "balanced"
            ),
        ),
    }
    finding_dfs = (
        measures_df.toDF("column_name", "measure").select(
            lit(name).alias("check_name"),
            "column_name",
            measure.cast("double"),
            finding.alias("finding"),
        )
        for name, (measures_df, finding) in checks.items()
    )
    return reduce(DataFrame.unionByName, finding_dfs)


def preview(raw: DataFrame, key: str, n_rows: int = 5) -> DataFrame:
    """Return the ``n_rows`` rows with the smallest keys, deduplicated by key and ranked in ``place``.

    A key-only scan finds the minimum of each hash bucket, which gives an upper bound on the keys
    to return. Full rows are then read with predicate pushdown, avoiding a large sort.
    """
    bucket_minima_df = (
        raw.dropna(subset=[key])
        .groupBy(xxhash64(key) % _N_HASH_BUCKETS)
        .agg(F.min(key).alias(key))
    )
    smallest_keys = bucket_minima_df.orderBy(key).take(n_rows)
    candidates_df = raw.filter(
        col(key) <= smallest_keys[-1][key]
        if len(smallest_keys) == n_rows
        else isnotnull(key)
    )
    row_number = F.row_number().over(Window.orderBy(key)).alias("place")
    non_key_cols = (quoted(name) for name in raw.columns if name != key)
    return (
        candidates_df.dropDuplicates([key])
        .orderBy(key)
        .limit(n_rows)
        .select(key, row_number, *non_key_cols)
    )


def _column_kind(field: StructField) -> str:
    kinds = (
        kind
        for base_type, kind in _KIND_BY_TYPE.items()
        if isinstance(field.dataType, base_type)
    )
    return next(kinds, field.dataType.typeName())


def _is_null(field: StructField) -> Column:
    value = column(field.name)
    return (
        isnull(value) | isnan(value)
        if _column_kind(field) == "float"
        else isnull(value)
    )


def _label_column(raw: DataFrame) -> Column:
    return parse_label(raw.schema[LABEL]).alias(LABEL)


def _select_numeric_features(
    raw: DataFrame, features: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return raw.select(
        *(as_number(raw.schema[name]).alias(name) for name in features), *extra_cols
    )


def _sum_value_counts(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    return counts_df.groupBy(*group_cols, "column_name", "value").agg(
        F.sum("n").alias("n")
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))

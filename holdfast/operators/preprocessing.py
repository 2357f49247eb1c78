"""Preprocess typed customer records into model inputs: impute, derive, scale and one-hot encode.

MLlib's built-in stages would give different results: its imputer uses an approximate median, its
scaler uses the sample standard deviation, and its encoder drops the last category instead of the first.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructField

from holdfast import defaults
from holdfast.errors import InvalidInputError
from holdfast.functions.features import build_derived_features
from holdfast.functions.numbers import as_number, finite, safe_divide
from holdfast.functions.text import column, quoted, string_array_literal
from holdfast.operators.cleaning import cast_features, split_columns_by_type
from holdfast.operators.gaps import compute_missing_shares
from holdfast.operators.ordering import with_row_number
from holdfast.operators.splitting import SUBSET
from holdfast.operators.statistics import (
    numeric_statistics,
    describe_text_counts,
    value_counts,
)
from holdfast.operators.validation import require_columns
from holdfast.schema import CUSTOMER_ID, DERIVED_TYPES, LABEL
from holdfast.session import checkpoint, run_concurrently

FEATURES_COLUMN = "features"
CODED_FEATURES_COLUMN = "coded_features"
MAX_CATEGORIES_SETTING = "spark.holdfast.preprocess.maxCategories"
DEFAULT_MAX_CATEGORIES = 100_000

# Larger vocabularies are encoded by a loop instead of one generated comparison per category.
_MAX_INLINE_SLOTS = 64
# Tree models read dense vectors faster, but high-cardinality features would fill them with zeros.
_MAX_DENSE_SLOTS = 256
# MLlib trees default to 32 bins per feature, and one is reserved for "none of these slots".
_SLOTS_PER_CODE = 31


class Scaler(NamedTuple):
    """Parameters to scale a feature as ``(value - center) / spread``, imputing missing values with ``fill_number``."""

    feature: str
    fill_number: float
    center: float
    spread: float


class Encoder(NamedTuple):
    """Parameters to one-hot encode a feature, dropping the first sorted category and imputing nulls with ``fill_text``."""

    feature: str
    fill_text: str
    categories: list[str]


def build_model_inputs(
    values: Mapping[str, Column], fill_values: Mapping[str, Column], derive: bool = True
) -> dict[str, Column]:
    """Return the imputed input columns and, if ``derive`` is set, the features derived from them.

    Missing derived values are also imputed when ``fill_values`` has an entry for the feature.
    """
    inputs = {
        name: coalesce(value, fill_values[name]) for name, value in values.items()
    }
    if derive:
        for name, value in build_derived_features(inputs).items():
            value = finite(value) if DERIVED_TYPES[name] == "double" else value
            inputs[name] = (
                coalesce(value, fill_values[name]) if name in fill_values else value
            )
    return inputs


class _DeriveParam(Params):
    derive = Param(
        Params._dummy(),
        "derive",
        "whether the five derived features are model inputs too",
    )


class PreprocessorModel(
    Model, _DeriveParam, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted preprocessor. It is a pure projection, so each row is transformed independently."""

    scalerValues = Param(
        Params._dummy(), "scalerValues", "the fitted scalers, in slot order"
    )
    encoderValues = Param(
        Params._dummy(), "encoderValues", "the fitted encoders, in slot order"
    )

    def __init__(
        self,
        scalers: Sequence[Scaler] = (),
        encoders: Sequence[Encoder] = (),
        derive: bool = True,
    ) -> None:
        super().__init__()
        self._set(
            scalerValues=list(map(list, scalers)),
            encoderValues=list(map(list, encoders)),
            derive=derive,
        )

    @property
    def scalers(self) -> list[Scaler]:
        """The scalers in slot order."""
        return [Scaler(*values) for values in self.getOrDefault(self.scalerValues)]

    @property
    def encoders(self) -> list[Encoder]:
        """The encoders in slot order."""
        return [Encoder(*values) for values in self.getOrDefault(self.encoderValues)]

    @property
    def derives(self) -> bool:
        """Whether derived features are computed from the imputed values rather than read from the input."""
        return self.getOrDefault(self.derive)

    @property
    def slot_names(self) -> list[str]:
        """The name of each vector slot: the feature name if scaled, or ``feature=category`` if one-hot encoded."""
        one_hot_names = [
            f"{encoder.feature}={category}"
            for encoder in self.encoders
            for category in encoder.categories[1:]
        ]
        return [scaler.feature for scaler in self.scalers] + one_hot_names

    def inputs(self, df: DataFrame) -> dict[str, Column]:
        """Return the imputed and derived columns for ``df``, before scaling and encoding."""
        fill_values = {
            feature: lit(fill_value)
            for feature, fill_value, *_ in (*self.scalers, *self.encoders)
        }
        input_cols = [
            name for name in fill_values if not (self.derives and name in DERIVED_TYPES)
        ]
        require_columns(df, input_cols)
        numeric_cols = {scaler.feature for scaler in self.scalers}
        values = {
            name: (as_number if name in numeric_cols else _cast_to_string)(
                df.schema[name]
            )
            for name in input_cols
        }
        return build_model_inputs(values, fill_values, self.derives)

    def to_arrays(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as an array of doubles. Use ``transform`` for an MLlib vector."""
        scaled, positions = self._scale_and_look_up(df)
        one_hot_arrays = [
            _one_hot(name, len(encoder.categories) - 1)
            for name, encoder in zip(positions, self.encoders)
        ]
        feature_array = concat(
            array(*scaled.values()).cast("array<double>"), *one_hot_arrays
        )
        return (
            df.withColumns(positions)
            .withColumn(FEATURES_COLUMN, feature_array)
            .drop(*positions)
        )

    def to_coded_vectors(self, df: DataFrame) -> DataFrame:
        """Add ``coded_features``, a compact, lossless encoding of ``features`` for tree models.

        Scaled numeric features come first. Each batch of up to 31 one-hot slots of a feature is then
        packed into one categorical code: the 1-based index of the active slot, or 0 if none is active.
        """
        scaled, positions = self._scale_and_look_up(df)
        values, nominal_attrs = list(scaled.values()), []
        for name, encoder in zip(positions, self.encoders):
            for slots in batched(range(1, len(encoder.categories)), _SLOTS_PER_CODE):
                nominal_attrs.append({"idx": len(values), "num_vals": len(slots) + 1})
                values.append(
                    expr(
                        f"if({name} BETWEEN {slots[0]} AND {slots[-1]}, {name} - {slots[0] - 1}, 0)"
                    )
                )
        attributes = {
            "numeric": [{"idx": index} for index in range(len(scaled))],
            "nominal": nominal_attrs,
        }
        metadata = {"ml_attr": {"num_attrs": len(values), "attrs": attributes}}
        vector = array_to_vector(array(*values).cast("array<double>")).alias(
            CODED_FEATURES_COLUMN, metadata=metadata
        )
        return (
            df.withColumns(positions)
            .withColumn(CODED_FEATURES_COLUMN, vector)
            .drop(*positions)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_slots = len(self.slot_names)
        if n_slots > _MAX_DENSE_SLOTS:
            df = self._to_sparse_vectors(dataset)
            vector = col(FEATURES_COLUMN)
        else:
            df = self.to_arrays(dataset)
            vector = array_to_vector(col(FEATURES_COLUMN))
        # Tree models infer feature types from metadata, so it must be identical for dense and sparse vectors.
        return df.withColumn(
            FEATURES_COLUMN,
            vector.alias(FEATURES_COLUMN, metadata={"ml_attr": {"num_attrs": n_slots}}),
        )

    def _to_sparse_vectors(self, df: DataFrame) -> DataFrame:
        scaled, positions = self._scale_and_look_up(df)
        category_sizes = {
            name: len(encoder.categories)
            for name, encoder in zip(positions, self.encoders)
        }
        # MLlib drops the last index, so map position 0 (no active slot) to it. The size metadata lets fit skip a scan.
        indices = [
            pmod(positions[name] - 1, size).alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
            )
            for name, size in category_sizes.items()
        ]
        indexed_df = df.withColumns(scaled).select("*", *indices)
        one_hot_cols = {
            name: f"{name}_slots" for name, size in category_sizes.items() if size > 1
        }
        encoder = OneHotEncoder(
            inputCols=list(one_hot_cols), outputCols=list(one_hot_cols.values())
        ).fit(indexed_df)
        assembler = VectorAssembler(
            inputCols=[*scaled, *one_hot_cols.values()], outputCol=FEATURES_COLUMN
        )
        return assembler.transform(encoder.transform(indexed_df)).drop(
            *scaled, *positions, *one_hot_cols.values()
        )

    def _scale_and_look_up(
        self, df: DataFrame
    ) -> tuple[dict[str, Column], dict[str, Column]]:
        """Return scaled values and 1-based one-hot positions (0 for none), keyed by temporary column name."""
        inputs = self.inputs(df)
        scaled = {
            f"_scaled_{index}": (inputs[scaler.feature] - scaler.center) / scaler.spread
            for index, scaler in enumerate(self.scalers)
        }
        positions = {
            f"_position_{index}": array_position(
                string_array_literal(encoder.categories[1:]), inputs[encoder.feature]
            )
            for index, encoder in enumerate(self.encoders)
        }
        return scaled, positions


class Preprocessor(
    Estimator, _DeriveParam, DefaultParamsReadable, DefaultParamsWritable
):
    """An estimator that fits fill values, scalers and vocabularies; usable as an MLlib ``Pipeline`` stage.

    ``inputCols`` defaults to all numeric and text columns except the ID, label and subset. A column
    that exceeds ``maxMissingShare`` is excluded from the vector and treated as missing in every row.
    ``maxCategories`` defaults to the session's ``spark.holdfast.preprocess.maxCategories``.
    """

    inputCols = Param(
        Params._dummy(),
        "inputCols",
        "the columns to read, or none for all suitable ones",
    )
    maxMissingShare = Param(
        Params._dummy(),
        "maxMissingShare",
        "largest missing share of a column that is kept",
    )
    maxCategories = Param(
        Params._dummy(),
        "maxCategories",
        "most categories that all text columns may have",
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        derive: bool = True,
        maxMissingShare: float = defaults.MAX_MISSING_SHARE,
        maxCategories: int | None = None,
    ) -> None:
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            derive=derive,
            maxMissingShare=maxMissingShare,
            maxCategories=maxCategories,
        )

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        input_cols = self.getOrDefault(self.inputCols)
        df = (
            dataset.select(*map(quoted, input_cols))
            if input_cols
            else dataset.drop(CUSTOMER_ID, LABEL, SUBSET)
        )
        if not self.getOrDefault(self.derive):
            return PreprocessorModel(
                *self._fit_columns(cast_features(df)), derive=False
            )

        scalers, encoders = self._fit_columns(cast_features(df.drop(*DERIVED_TYPES)))
        inputs = PreprocessorModel(scalers, encoders).inputs(df)
        derived_df = df.select(*(inputs[name].alias(name) for name in DERIVED_TYPES))
        derived_scalers, derived_encoders = self._fit_columns(derived_df)
        return PreprocessorModel(scalers + derived_scalers, encoders + derived_encoders)

    def _fit_columns(self, df: DataFrame) -> list[list]:
        max_missing_share = self.getOrDefault(self.maxMissingShare)
        session_max_categories = int(
            df.sparkSession.conf.get(
                MAX_CATEGORIES_SETTING, str(DEFAULT_MAX_CATEGORIES)
            )
        )
        numeric_cols, text_cols = split_columns_by_type(df, exclude=())
        return run_concurrently(
            df.sparkSession,
            lambda: _fit_scalers(df, numeric_cols, max_missing_share),
            lambda: _fit_encoders(
                df,
                text_cols,
                max_missing_share,
                self.getOrDefault(self.maxCategories) or session_max_categories,
            ),
        )


def build_scaler_table(
    df: DataFrame, features: Sequence[str], max_missing_share: float = 1.0
) -> DataFrame:
    """Return each feature's median, and its mean and population standard deviation after median imputation.

    Features that exceed ``max_missing_share`` are excluded.
    """
    n_rows = col("n_rows")
    n_values = col("n_values")
    median = col("median")
    # The imputed column is the observed values plus copies of the median, so its moments
    # can be derived from those of the observed values without another pass.
    missing_share = safe_divide(n_rows - n_values, n_rows)
    median_offset = median - col("mean")
    stddev = sqrt(
        try_divide(
            col("squares") + median_offset * median_offset * n_values * missing_share,
            n_rows,
        )
    )
    return (
        numeric_statistics(df, features)
        .filter(missing_share <= max_missing_share)
        .select(
            col("column_name").alias("feature"),
            (array_position(string_array_literal(features), col("column_name")) - 1)
            .cast("int")
            .alias("slot_no"),
            (n_rows - n_values).alias("n_filled"),
            median.alias("fill_number"),
            (col("mean") + median_offset * missing_share).alias("center"),
            when(stddev == 0, 1.0).otherwise(stddev).alias("spread"),
        )
    )


def build_encoder_table(
    df: DataFrame, features: Sequence[str], first_slot: int, rare_pct: float = 1
) -> DataFrame:
    """Return the frequency and vector slot of each feature's categories, with no cardinality limit."""
    counts_df = checkpoint(value_counts(df, features))
    summaries = {
        summary.column_name: summary
        for summary in describe_text_counts(counts_df).collect()
    }

    # Each feature's first category is dropped, so its second category maps to the next available slot.
    feature_info, next_slot = lit(None), first_slot
    for summary in (summaries[feature] for feature in features if feature in summaries):
        info_struct = struct(
            lit(next_slot - 2),
            lit(summary.mode).cast("string"),
            lit(summary.n_rows).cast("long"),
        )
        feature_info = when(
            col("column_name") == summary.column_name, info_struct
        ).otherwise(feature_info)
        next_slot += max(summary.n_distinct - 1, 0)
    feature_info = feature_info.cast(
        "struct<slot_offset long, mode string, n_rows long>"
    )

    position = col("position")
    return with_row_number(
        counts_df.dropna(subset=["value"]), ["column_name"], ["value"], "position"
    ).select(
        col("column_name").alias("feature"),
        col("value").alias("category"),
        col("n").alias("n_customers"),
        (col("value") == feature_info["mode"]).alias("is_fill"),
        (col("n") * 100 < feature_info["n_rows"] * rare_pct).alias("is_rare"),
        when(position > 1, feature_info["slot_offset"] + position)
        .cast("int")
        .alias("slot_no"),
    )


def _fit_scalers(
    df: DataFrame, features: Sequence[str], max_missing_share: float
) -> list[Scaler]:
    if not features:
        return []
    scalers_df = build_scaler_table(df, features, max_missing_share).dropna(
        subset=["fill_number"]
    )
    scaler_rows = sorted(scalers_df.collect(), key=lambda row: row.slot_no)
    overflow_cols = [
        row.feature
        for row in scaler_rows
        if not math.isfinite(row.center) or math.isnan(row.spread)
    ]
    if overflow_cols:
        raise InvalidInputError(
            f"These columns hold numbers too large to scale: {', '.join(overflow_cols)}"
        )
    return [
        Scaler(row.feature, row.fill_number, row.center, row.spread)
        for row in scaler_rows
    ]


def _fit_encoders(
    df: DataFrame,
    text_cols: Sequence[str],
    max_missing_share: float,
    max_categories: int,
) -> list[Encoder]:
    # Allow one extra row per column for its null count.
    max_count_rows = max_categories + len(text_cols)
    count_rows = value_counts(df, text_cols).take(max_count_rows + 1)
    if sum(row.value is not None for row in count_rows) > max_categories:
        missing_shares = compute_missing_shares(df.select(*map(quoted, text_cols)))
        retained_cols = [
            name for name in text_cols if missing_shares[name] <= max_missing_share
        ]
        if len(retained_cols) < len(text_cols):
            return _fit_encoders(df, retained_cols, max_missing_share, max_categories)
        raise InvalidInputError(
            f"The text columns have more than {max_categories} categories, each of which would widen the model. "
            f"Leave ids and free text out, or raise {MAX_CATEGORIES_SETTING} (--max-categories)."
        )

    encoders = []
    for feature in text_cols:
        category_counts = {
            row.value: row.n for row in count_rows if row.column_name == feature
        }
        n_rows = sum(category_counts.values())
        n_missing = category_counts.pop(None, 0)
        if category_counts and n_missing / n_rows <= max_missing_share:
            encoders.append(
                Encoder(
                    feature,
                    max(sorted(category_counts), key=category_counts.get),
                    sorted(category_counts),
                )
            )
    return encoders


def _cast_to_string(field: StructField) -> Column:
    return (
        column(field.name)
        if isinstance(field.dataType, StringType)
        else column(field.name).cast("string")
    )


def _one_hot(position_col: str, n_slots: int) -> Column:
    """Return a one-hot array of ``n_slots`` doubles for the 1-based index in ``position_col``."""
    if n_slots > _MAX_INLINE_SLOTS:
        return expr(
            f"transform(sequence(1, {n_slots}), slot -> double(slot = {position_col}))"
        )
    return expr(
        f"array({', '.join(f'double({position_col} = {slot + 1})' for slot in range(n_slots))})"
    )

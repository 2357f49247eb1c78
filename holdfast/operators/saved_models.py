"""Logistic regression models stored as table rows, each with its preprocessor.

Each row is converted to a *scorecard*: a struct with the fill value and weights of every feature.
A single expression scores a customer against any scorecard, so the query plan is the same size
whether the scorecard is a literal or is joined to each row from a table of many models.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    to_date,
)

from holdfast import defaults
from holdfast.functions.numbers import as_number
from holdfast.operators.joins import fits_broadcast, lookup
from holdfast.operators.ordering import get_max_row_per_key
from holdfast.operators.preprocessing import PreprocessorModel, build_model_inputs
from holdfast.operators.projection import with_pushdown_barrier
from holdfast.operators.training import LOGISTIC_REGRESSION
from holdfast.operators.validation import require_columns
from holdfast.schema import (
    ENCODED_INPUTS,
    FEATURES,
    NUMERIC_FEATURES,
    PROBABILITY,
    SCALED_INPUTS,
)

_SCORECARD = "_scorecard"
_SCORECARD_TYPE = """struct<
    intercept double,
    scalers array<struct<fill double, center double, weight double>>,
    encoders array<struct<fill string, weights map<string, double>>>>"""
_SCORECARD_SQL = """named_struct(
    'intercept', intercept,
    'scalers', transform(scalers, (scaler, i) -> named_struct(
        'fill', scaler.fill_number, 'center', scaler.center, 'weight', weights[i] / scaler.spread)),
    'encoders', transform(encoders, (encoder, i) -> named_struct(
        'fill', encoder.fill_text,
        'weights', map_from_arrays(
            slice(encoder.categories, 2, size(encoder.categories) - 1),
            slice(
                weights,
                aggregate(slice(encoders, 1, i), size(scalers) + 1, (slot, e) -> slot + size(e.categories) - 1),
                size(encoder.categories) - 1)))))"""


@dataclass(frozen=True)
class SavedModel:
    """A saved model, loaded with its preprocessor."""

    model_id: int
    preprocessor: PreprocessorModel
    scorecard_json: str
    kind: str = LOGISTIC_REGRESSION

    def score(self, df: DataFrame) -> DataFrame:
        """Add each row's unrounded churn probability. Supports streaming DataFrames."""
        return apply_scorecards(
            df.withColumn(
                _SCORECARD, from_json(lit(self.scorecard_json), _SCORECARD_TYPE)
            )
        )


def load_current(
    models_df: DataFrame, model_name: str = defaults.SERVED_MODEL
) -> SavedModel | None:
    """Load the latest model saved under ``model_name``, or return ``None`` if there is none."""
    latest_first_df = models_df.filter(col("model_name") == model_name).orderBy(
        desc("saved_at"), desc("model_id")
    )
    row = latest_first_df.selectExpr(
        "model_id", "scalers", "encoders", f"to_json({_SCORECARD_SQL}) AS scorecard"
    ).first()
    return row and SavedModel(
        row.model_id, PreprocessorModel(row.scalers, row.encoders), row.scorecard
    )


def get_current_scorecards(models_df: DataFrame) -> DataFrame:
    """Return the ``model_name``, ``model_id`` and scorecard of the latest model for each name."""
    current_df = get_max_row_per_key(
        models_df, ["model_name"], ["saved_at", "model_id"]
    )
    return current_df.selectExpr(
        "model_name", "model_id", f"{_SCORECARD_SQL} AS {_SCORECARD}"
    )


def apply_scorecards(df: DataFrame) -> DataFrame:
    """Replace each row's scorecard with the predicted probability, or null if the row has no scorecard."""
    require_columns(df, FEATURES)
    scalers = {
        name: f"{_SCORECARD}.scalers[{index}]"
        for index, name in enumerate(SCALED_INPUTS)
    }
    encoders = {
        name: f"{_SCORECARD}.encoders[{index}]"
        for index, name in enumerate(ENCODED_INPUTS)
    }
    values = {
        name: as_number(df.schema[name]) if name in NUMERIC_FEATURES else expr(name)
        for name in FEATURES
    }
    inputs = build_model_inputs(
        values,
        {name: expr(f"{path}.fill") for name, path in (scalers | encoders).items()},
    )

    terms = [f"{_SCORECARD}.intercept"]
    terms += [
        f"(_{name} - {scaler}.center) * {scaler}.weight"
        for name, scaler in scalers.items()
    ]
    terms += [
        f"coalesce({encoder}.weights[_{name}], 0)" for name, encoder in encoders.items()
    ]
    inputs_df = df.withColumns({f"_{name}": value for name, value in inputs.items()})
    scored_df = with_pushdown_barrier(
        inputs_df, PROBABILITY, expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
    )
    return scored_df.drop(_SCORECARD, *(f"_{name}" for name in inputs))


def score_by_model_id(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score each row with the saved model matching its ``model_id``."""
    scorecards_df = models_df.selectExpr(
        "model_id", f"{_SCORECARD_SQL} AS {_SCORECARD}"
    )
    return apply_scorecards(lookup(df, scorecards_df, "model_id"))


def score_with_each_model(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score each row with every saved model, adding ``model_id``. Scans the input once if the ids can be broadcast."""
    model_ids_df = models_df.select("model_id")
    cross_joined_df = df.crossJoin(
        broadcast(model_ids_df) if fits_broadcast(model_ids_df) else model_ids_df
    )
    return score_by_model_id(cross_joined_df, models_df)


def with_model_as_of(
    df: DataFrame,
    models_df: DataFrame,
    timestamp_column: str,
    model_name: str = defaults.SERVED_MODEL,
) -> DataFrame:
    """Add the ``model_id`` served under ``model_name`` as of ``timestamp_column``, or null before the first save.

    Versions are bucketed by the days they were active, so each row joins on its date and compares
    only a few candidates. Later dates are clamped to the date of the last save.
    """
    versions_df = models_df.filter(col("model_name") == model_name)
    replaced_at = lead("saved_at").over(
        Window.partitionBy("model_name").orderBy("saved_at", "model_id")
    )
    active_days = sequence(
        to_date("saved_at"), to_date(coalesce(replaced_at, "saved_at"))
    )
    exploded_df = versions_df.withColumn("_day", active_days).withColumn(
        "_day", explode("_day")
    )
    daily_versions_df = exploded_df.groupBy("_day").agg(
        collect_list(struct("saved_at", "model_id")).alias("_versions")
    )
    last_save_date = versions_df.agg(F.max(to_date("saved_at"))).first()[0]
    joined_df = lookup(
        df.withColumn("_day", least(to_date(timestamp_column), lit(last_save_date))),
        daily_versions_df,
        "_day",
    )
    active_version = array_max(
        F.filter(
            "_versions", lambda version: version["saved_at"] <= col(timestamp_column)
        )
    )
    return joined_df.withColumn("model_id", active_version["model_id"]).drop(
        "_day", "_versions"
    )


def build_inventory(models_df: DataFrame) -> DataFrame:
    """List each saved model with its version number per name, its successor and its feature vector slot names."""
    version_window = Window.partitionBy("model_name").orderBy("saved_at", "model_id")
    next_model_id = lead("model_id").over(version_window)
    slot_names = expr("""concat(
        scalers.feature,
        flatten(transform(encoders, encoder -> transform(
            slice(encoder.categories, 2, size(encoder.categories)),
            category -> concat(encoder.feature, '=', category)))))""")
    return models_df.select(
        "model_id",
        "model_name",
        row_number().over(version_window).alias("model_version"),
        next_model_id.alias("replaced_by"),
        next_model_id.isNull().alias("is_current"),
        size(slot_names).alias("n_slots"),
        slot_names.alias("slot_names"),
    )

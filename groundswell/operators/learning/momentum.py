"""Four-week listener forecasts and breakout predictions from the last five growth rates."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, literal_frame
from groundswell.functions.numeric import sorted_percentile
from groundswell.operators.learning import UNBOUNDED_MAX_ITER
from groundswell.operators.ranking import exact_percentiles, mid_ranks
from groundswell.operators.series import ARTIST_DATE_WINDOW

HORIZON = timedelta(weeks=4)

# Number of lagged growth rates used as features. Computing them requires one extra snapshot.
RECENT_STEPS = 5

# A breakout is a gain of at least this percentage over the horizon, by an artist in this range.
BREAKOUT_PERCENT = 3
BREAKOUT_LISTENER_RANGE = (1000, 249_999)

# Growth rates are in percent per week. Below this rate, differences are mostly noise.
_LOW_GROWTH_RATE = "0.05D"

_IN_BREAKOUT_RANGE = "listeners BETWEEN {} AND {}".format(*BREAKOUT_LISTENER_RANGE)

_FORECAST_FEATURES = [*(f"recent[{lag}]" for lag in range(RECENT_STEPS)), "usual"]
_BREAKOUT_FEATURES = [
    *(f"asinh(4 * {rate})" for rate in _FORECAST_FEATURES),
    "log1p(listeners)",
]


def _growth_rate_sql(end_count: str, start_count: str, days: str | int) -> str:
    return f"700 * (log1p(greatest({end_count}, 0)) - log1p(greatest({start_count}, 0))) / {days}"


def _is_breakout_sql(end_count: str, start_count: str) -> str:
    return f"{end_count} * 100BD >= {start_count} * {100 + BREAKOUT_PERCENT}BD"


def build_momentum_features(
    snapshots: DataFrame, series_start: date, cutoff: date
) -> DataFrame:
    """Build the training and scoring rows, using no data after `cutoff` to avoid leakage.

    Each row has the artist's median recent growth rate (`usual`) and the `recent` rates with
    outliers clipped. Rows dated on the cutoff are for scoring; all others have `later_listeners`.
    """
    horizon_window = f"""(PARTITION BY artist_id ORDER BY snapshot_date
                 RANGE BETWEEN {HORIZON.days} FOLLOWING AND {HORIZON.days} FOLLOWING)"""
    days_sql = f"datediff(snapshot_date, lag(snapshot_date) OVER {ARTIST_DATE_WINDOW})"
    lagged_rates_sql = ", ".join(
        f"lag(pace, {lag}) OVER {ARTIST_DATE_WINDOW}" for lag in range(RECENT_STEPS)
    )
    clipped_rates_sql = ", ".join(
        f"least(greatest(paces[{lag}], usual - 2 * scale), usual + 2 * scale)"
        for lag in range(RECENT_STEPS)
    )
    base_cols = ("artist_id", "snapshot_date", "listeners")
    return (
        snapshots.where(
            f"snapshot_date BETWEEN DATE '{series_start}' AND DATE '{cutoff}'"
        )
        .selectExpr(
            *base_cols,
            f"{_growth_rate_sql('listeners', f'lag(listeners) OVER {ARTIST_DATE_WINDOW}', days_sql)} AS pace",
            f"max(listeners) OVER {horizon_window} AS later_listeners",
        )
        .selectExpr("*", f"array({lagged_rates_sql}) AS paces")
        .where(f"paces[{RECENT_STEPS - 1}] IS NOT NULL")
        .where(f"later_listeners IS NOT NULL OR snapshot_date = DATE '{cutoff}'")
        .withColumn("usual", sorted_percentile("sort_array(paces)", 50))
        .selectExpr("*", f"abs(usual) + {_LOW_GROWTH_RATE} AS scale")
        .selectExpr(
            *base_cols,
            "later_listeners",
            "usual",
            "scale",
            f"array({clipped_rates_sql}) AS recent",
        )
    )


def _linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel, features: list[str]
) -> str:
    """Return a fitted model's linear predictor as SQL, to score rows without building vectors.

    Weights are rounded because their last digits depend on task completion order.
    """
    weights = [model.intercept, *model.coefficients.toArray()]
    terms = zip(weights, ["1", *features], strict=True)
    return f"({' + '.join(f'{weight:.7f}D * {feature}' for weight, feature in terms)})"


def _with_prior_examples(
    examples_df: DataFrame, width: int, labels: tuple[float, ...]
) -> DataFrame:
    """Add a zero-feature example per label so that fitting succeeds without training data."""
    prior_df = literal_frame(
        examples_df.sparkSession,
        ({"features": [0] * width, "label": label, "weight": 0.01} for label in labels),
        "features array<double>, label double, weight double",
    )
    return examples_df.unionByName(prior_df).withColumn(
        "features", array_to_vector("features")
    )


def fit_forecast(rows: DataFrame) -> LinearRegressionModel:
    """Fit a linear model of the future growth rate's deviation from the recent median.

    `rows` comes from `build_momentum_features`. Large deviations are down-weighted, so the fit
    reflects typical artists rather than viral outliers while needing only a single pass.
    """
    training_df = (
        rows.where("later_listeners IS NOT NULL")
        .selectExpr(
            "*",
            f"{_growth_rate_sql('later_listeners', 'listeners', HORIZON.days)} - usual AS label",
        )
        .selectExpr(
            f"array({', '.join(_FORECAST_FEATURES)}) AS features",
            "label",
            "1 / (scale * greatest(abs(label), scale / 20)) AS weight",
        )
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=1e-6, solver="normal"
    )
    return regression.fit(
        _with_prior_examples(training_df, len(_FORECAST_FEATURES), labels=(0.0,))
    )


def forecast_listeners(rows: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Forecast listeners one horizon after the cutoff of the `build_momentum_features` rows."""
    log_growth_sql = f"(usual + {_linear_predictor_sql(model, _FORECAST_FEATURES)}) * {HORIZON.days} / 700"
    return rows.where("later_listeners IS NULL").selectExpr(
        "artist_id",
        f"date_add(snapshot_date, {HORIZON.days}) AS target_date",
        "listeners AS cutoff_listeners",
        f"least(greatest(expm1(log1p(listeners) + {log_growth_sql}), 0), pow(2, 63)) AS forecast_listeners",
    )


def forecast_errors(forecasts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute median relative error for the forecast and a no-change baseline, given actuals."""
    actuals_df = snapshots.where("listeners > 0").selectExpr(
        "artist_id", "snapshot_date AS target_date", "listeners"
    )
    predictions_df = forecasts.join(
        actuals_df, ["artist_id", "target_date"]
    ).selectExpr(
        "listeners",
        "stack(2, 'forecast', forecast_listeners, 'no_change', double(cutoff_listeners))"
        " AS (method, guess)",
    )
    relative_error = F.expr("abs(guess - listeners) / listeners")
    medians_df = exact_percentiles(
        predictions_df, ["method"], relative_error, median_error=50
    )
    return medians_df.withColumnRenamed("group_rows", "artists")


def fit_breakout(rows: DataFrame) -> LogisticRegressionModel:
    """Fit a breakout classifier on `build_momentum_features` rows in the breakout size range."""
    training_df = rows.where(
        f"later_listeners IS NOT NULL AND {_IN_BREAKOUT_RANGE}"
    ).selectExpr(
        f"array({', '.join(_BREAKOUT_FEATURES)}) AS features",
        f"double({_is_breakout_sql('later_listeners', 'listeners')}) AS label",
        "1D AS weight",
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.002, maxIter=UNBOUNDED_MAX_ITER, tol=1e-4
    )
    return regression.fit(
        _with_prior_examples(training_df, len(_BREAKOUT_FEATURES), labels=(0.0, 1.0))
    )


def predict_breakouts(
    rows: DataFrame, model: LogisticRegressionModel, future_df: DataFrame
) -> DataFrame:
    """Predict the `probability` of a breakout after the cutoff for each artist in the size range.

    `future_df` holds the snapshots from one horizon later, if any. They are only used to populate
    `broke_out`.
    """
    scoring_df = rows.where(f"later_listeners IS NULL AND {_IN_BREAKOUT_RANGE}")
    actuals_df = future_df.selectExpr("artist_id", "listeners AS actual")
    return scoring_df.join(actuals_df, "artist_id", "left").selectExpr(
        "artist_id",
        f"1 / (1 + exp(-{_linear_predictor_sql(model, _BREAKOUT_FEATURES)})) AS probability",
        f"{_is_breakout_sql('actual', 'listeners')} AS broke_out",
    )


def area_under_roc(chances: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC from rank sums. It is null unless both classes are present."""
    labelled_df = chances.where("broke_out IS NOT NULL")
    totals_df = aggregate(
        mid_ranks(labelled_df, "probability", place="'all'").add_to(
            labelled_df, "artist_id"
        ),
        [],
        breakouts="count_if(broke_out)",
        others="count_if(NOT broke_out)",
        mean_place="avg(if(broke_out, place, NULL))",
    )
    return totals_df.selectExpr(
        "breakouts",
        "others",
        "try_divide(mean_place - (breakouts + 1) / 2, others) AS auc",
    )

"""Regression of listener growth on size, chart presence, links to larger artists and genre."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, literal_frame
from groundswell.sources.scratch import store

TERMS = {
    "log_listeners": "ln(starting_listeners)",
    "charted": "double(min_page IS NOT NULL)",
    "log_larger_neighbours": "log1p(larger_neighbours)",
}

# Growth in percent per week, so that series of different lengths are comparable.
OUTCOME = """700 * ln(latest_listeners / starting_listeners)
             / datediff(series_end_date, series_start_date)"""

# Variances below this, and eigenvalues below its square root, are treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-22


def fit_growth_regression(profile_df: DataFrame, min_weeks: int) -> DataFrame:
    """Fit an OLS regression of weekly growth on `TERMS`, with one intercept per genre.

    `profile_df` must also have `larger_neighbours`. Demeaning within each genre eliminates the
    intercepts (Frisch-Waugh-Lovell theorem), so a single aggregation gives the exact fit and the
    remaining linear system has three unknowns regardless of the number of genres.
    """
    variables = {**TERMS, "outcome": OUTCOME}
    observations_df = profile_df.where(
        f"weeks_tracked >= {max(min_weeks, 2)} AND starting_listeners > 0 AND latest_listeners > 0"
    ).selectExpr(
        "coalesce('genre:' || primary_genre, 'no_genre') AS term",
        *(f"{expr} AS {name}" for name, expr in variables.items()),
    )
    cross_products = {
        f"{a}_by_{b}": (a, b) for a, b in combinations_with_replacement(variables, 2)
    }
    genre_stats = store(
        aggregate(
            observations_df,
            ["term"],
            members="count(*)",
            **{f"mean_{name}": f"avg({name})" for name in variables},
            **{
                name: f"covar_pop({a}, {b}) * count(*)"
                for name, (a, b) in cross_products.items()
            },
        ),
        artists="coalesce(sum(members), 0)",
        mean="try_divide(sum(members * mean_outcome), sum(members))",
        **{name: f"coalesce(sum({name}), 0)" for name in cross_products},
    )
    num_artists = genre_stats.figures["artists"]
    within_scatter = np.zeros((len(variables), len(variables)))
    within_scatter[np.triu_indices_from(within_scatter)] = [
        genre_stats.figures[name] for name in cross_products
    ]
    within_scatter += np.triu(within_scatter, 1).T

    slopes, r_squared = [None] * len(TERMS), None
    if _is_full_rank(within_scatter[:-1, :-1], num_artists):
        solution = np.linalg.solve(within_scatter[:-1, :-1], within_scatter[:-1, -1])
        ss_between_sql = (
            f"sum(members * pow(mean_outcome - {genre_stats.figures['mean']!r}D, 2))"
        )
        ss_total = (
            within_scatter[-1, -1]
            + genre_stats.frame.selectExpr(ss_between_sql).first()[0]
        )
        ss_residual = within_scatter[-1, -1] - solution @ within_scatter[:-1, -1]
        slopes = solution.tolist()
        r_squared = (
            float(1 - ss_residual / ss_total)
            if ss_total > _VARIANCE_TOLERANCE * num_artists
            else None
        )

    slopes_by_term = dict(zip(TERMS, slopes, strict=True))
    explained_mean = sum(
        F.col(f"mean_{name}") * slope for name, slope in slopes_by_term.items()
    )
    intercept = F.col("mean_outcome") - explained_mean
    intercepts_df = genre_stats.frame.select("term", intercept.alias("coefficient"))
    slopes_df = literal_frame(
        profile_df.sparkSession,
        (
            {"term": name, "coefficient": slope}
            for name, slope in slopes_by_term.items()
        ),
        "term string, coefficient double",
    )
    return slopes_df.unionByName(intercepts_df).withColumns(
        {
            "artists": F.lit(num_artists).cast("bigint"),
            "r_squared": F.lit(r_squared).cast("double"),
        }
    )


def _is_full_rank(scatter_matrix: np.ndarray, num_observations: int) -> bool:
    """Return whether every term varies within genres and the terms are not collinear."""
    sums_of_squares = np.diag(scatter_matrix)
    if (sums_of_squares <= _VARIANCE_TOLERANCE * num_observations).any():
        return False
    correlations = scatter_matrix / np.sqrt(np.outer(sums_of_squares, sums_of_squares))
    return np.linalg.eigvalsh(correlations).min() > np.sqrt(_VARIANCE_TOLERANCE)

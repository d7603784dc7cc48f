"""Jobs that train ML models and publish their predictions and evaluation metrics."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from groundswell.frames import literal_frame
from groundswell.operators.graph.communities import find_communities
from groundswell.operators.graph.links import assign_group_ids, similarity_links
from groundswell.operators.learning import momentum, shapes
from groundswell.operators.learning.link_prediction import predict_similar_artists
from groundswell.plans.worklists import artists_without_edges
from groundswell.settings import Settings
from groundswell.sources.scratch import materialize
from groundswell.sources.warehouse import Replace, Warehouse

log = logging.getLogger(__name__)


def _fit_or_load[M: Model](
    warehouse: Warehouse, name: str, model_type: type[M], fit_fn: Callable[[], M] | None
) -> tuple[M, dict[str, str]]:
    """Fit and save a model, or load the published one if `fit_fn` is None.

    Returns the model and the commit marks that record its path (empty for a loaded model).
    """
    mark_key = f"fitted/{name}"
    if fit_fn is None:
        if mark_key not in warehouse.marks:
            raise LookupError(f"no {name} model has been fitted yet")
        return model_type.load(warehouse.marks[mark_key]), {}
    model = fit_fn()
    path = f"{warehouse.root}/_fitted/{name}/{uuid4().hex}"
    model.save(path)
    return model, {mark_key: path}


def _publish_with_quality(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    evaluate_fn: Callable[[DataFrame], DataFrame],
    marks: dict[str, str],
) -> DataFrame:
    """Publish predictions as `name` and their evaluation metrics as `<name>_quality`."""
    state = warehouse.stage(Replace(name, predictions))
    quality_write = Replace(f"{name}_quality", evaluate_fn(warehouse.read_state(state)))
    warehouse.publish(
        {name: state, quality_write.table: warehouse.stage(quality_write)}, marks
    )
    log.info(
        "%s: %s", quality_write.table, warehouse.read(quality_write.table).collect()
    )
    return warehouse.read(name)


def publish_forecast(
    warehouse: Warehouse, settings: Settings, cutoff: date, refit: bool = True
) -> DataFrame:
    """Publish listener forecasts for four weeks after `cutoff`, using a new or saved model."""
    name = "listener_forecast"
    snapshots = warehouse.read("artist_snapshots")
    features = materialize(
        momentum.build_momentum_features(snapshots, settings.series_start, cutoff)
    )
    fit_fn = partial(momentum.fit_forecast, features) if refit else None
    model, marks = _fit_or_load(warehouse, name, LinearRegressionModel, fit_fn)
    actuals = warehouse.read("artist_snapshots", [cutoff + momentum.HORIZON])
    evaluate_fn = partial(momentum.forecast_errors, snapshots=actuals)
    forecasts = momentum.forecast_listeners(features, model)
    return _publish_with_quality(warehouse, name, forecasts, evaluate_fn, marks)


def publish_breakouts(
    warehouse: Warehouse, settings: Settings, cutoff: date, refit: bool = True
) -> DataFrame:
    """Publish breakout probabilities for smaller artists, using a new or saved model."""
    name = "breakout_chances"
    snapshots = warehouse.read("artist_snapshots")
    features = materialize(
        momentum.build_momentum_features(snapshots, settings.series_start, cutoff)
    )
    fit_fn = partial(momentum.fit_breakout, features) if refit else None
    model, marks = _fit_or_load(warehouse, name, LogisticRegressionModel, fit_fn)
    actuals = warehouse.read("artist_snapshots", [cutoff + momentum.HORIZON])
    predictions = momentum.predict_breakouts(features, model, actuals)
    return _publish_with_quality(
        warehouse, name, predictions, momentum.area_under_roc, marks
    )


def publish_growth_shapes(
    warehouse: Warehouse, settings: Settings, last_date: date
) -> DataFrame:
    """Publish `growth_shapes` and `growth_shape_centres` for the series up to `last_date`."""
    snapshots = warehouse.read("artist_snapshots")
    clusters = shapes.cluster_curves(
        shapes.growth_curves(snapshots, settings.series_start, last_date)
    )
    warehouse.commit(
        Replace("growth_shapes", clusters.members),
        Replace("growth_shape_centres", clusters.centres),
    )
    return warehouse.read("growth_shapes")


def publish_communities(warehouse: Warehouse) -> DataFrame:
    """Publish artist communities as `communities` and their modularity as `communities_quality`."""
    communities = find_communities(
        similarity_links(warehouse.read("artist_similarities"))
    )
    quality_df = literal_frame(
        warehouse.spark, [{"modularity": communities.modularity}], "modularity double"
    )
    warehouse.commit(
        Replace(
            "communities",
            assign_group_ids(
                warehouse.read("artists"), communities.groups, "community"
            ),
        ),
        Replace("communities_quality", quality_df),
    )
    log.info("communities reach a modularity of %.3f", communities.modularity)
    return warehouse.read("communities")


def publish_predicted_similarities(
    warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Publish `predicted_similarities` for artists with no similarity list.

    Predictions are stored separately from the fetched edges.
    """
    predictions = predict_similar_artists(
        artists_without_edges(warehouse),
        warehouse.read("artists"),
        warehouse.read("artist_similarities"),
        settings.max_neighbours,
    )
    warehouse.commit(Replace("predicted_similarities", predictions))
    return warehouse.read("predicted_similarities")

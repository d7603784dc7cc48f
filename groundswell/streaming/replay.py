"""Replay historical data through a streaming job, to backfill its tables or to test it."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundswell.sources.warehouse import Warehouse
from groundswell.streaming.runner import LandingSource


def replay_history(
    job: Callable[[Warehouse, LandingSource], StreamingQuery],
    warehouse: Warehouse,
    history_df: DataFrame,
    order_expr: str,
    landing_path: str,
    num_batches: int = 3,
) -> None:
    """Write all of `history_df`, unchanged, to `landing_path` in batches and run `job` on each.

    Batches are ascending ranges of `order_expr`, a bigint SQL expression. The job is started
    after each batch is written and resumes from its checkpoint. Afterwards it can continue
    streaming from `landing_path`, and `warehouse` is at the latest version.
    """
    quantiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    (bounds,) = history_df.selectExpr(
        f"approx_percentile({order_expr}, array({quantiles}), 100)"
    ).first()
    for batch_number, (lower, upper) in enumerate(
        pairwise([None, *(bounds or [])[:-1], None]), 1
    ):
        batch_df = (
            history_df if lower is None else history_df.where(f"{order_expr} > {lower}")
        )
        batch_df = (
            batch_df if upper is None else batch_df.where(f"{order_expr} <= {upper}")
        )
        batch_df.write.parquet(f"{landing_path}/replay-{batch_number}")
        job(warehouse, LandingSource(landing_path)).awaitTermination()
    warehouse.refresh()

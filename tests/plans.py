"""Looking at the physical plans of results."""

import re

from pyspark.sql import DataFrame


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(result):
    """The result, unless its plan has Python, a product of tables or an unpartitioned window."""
    plan = get_executed_plan(result)
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan), plan
    assert not re.search(
        r"Window \[.*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan
    return result

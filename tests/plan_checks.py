"""Physical plan assertions that catch patterns that work on a sample but do not scale to a large corpus."""

import re

from pyspark.sql import DataFrame

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "MapInPandas",
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, before adaptive query execution."""
    return df._jdf.queryExecution().sparkPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, Python UDFs, or filters that re-tokenise the text."""
    plan = get_physical_plan(df)
    for operator in FORBIDDEN_OPERATORS:
        assert operator not in plan, plan
    assert not re.search(r"Filter .*regexp_extract_all", plan), plan

"""Helpers for finding which columns a physical plan shuffles."""

from pyspark.sql import DataFrame


def _scala_seq_to_list(seq):
    return [seq.apply(i) for i in range(seq.size())]


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns in any shuffle exchange of the DataFrame's initial physical plan."""
    columns = set()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
        stack += (
            [node.initialPlan()]
            if node.nodeName() == "AdaptiveSparkPlan"
            else _scala_seq_to_list(node.children())
        )
    return columns

"""Helpers for inspecting executed query plans and their Spark SQL metrics."""


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def total(df, operator_prefix, metric):
    """Execute ``df`` and sum ``metric`` over operators whose name starts with ``operator_prefix``."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    matching_nodes = (
        node for node in nodes if node.nodeName().startswith(operator_prefix)
    )
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


def rows_scanned(df):
    return total(df, "Scan parquet", "numOutputRows")


def rows_shuffled(df):
    return total(df, "Exchange", "shuffleRecordsWritten")


def _walk_plan(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))

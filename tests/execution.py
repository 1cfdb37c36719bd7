"""Helpers for inspecting Spark execution plans."""

import re

from pyspark.sql import DataFrame


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final adaptive plan, omitting the "Initial Plan" sections."""
    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final_lines, initial_plan_depth = [], None
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line).group())
        if initial_plan_depth is not None and depth < initial_plan_depth:
            initial_plan_depth = None
        if initial_plan_depth is None and "== Initial Plan ==" in line:
            initial_plan_depth = depth
        if initial_plan_depth is None:
            final_lines.append(line)
    return "\n".join(final_lines)


def get_shuffle_keys(plan: str) -> list[tuple[str, ...]]:
    """Return the hash partitioning columns of each shuffle in the plan, excluding reused exchanges."""
    partition_exprs = re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", plan)
    return sorted(tuple(re.findall(r"(\w+)#", expr)) for expr in partition_exprs)

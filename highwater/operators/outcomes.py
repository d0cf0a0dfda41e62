"""Ground-truth outcomes reported for requests, for comparison with served predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highwater.domain import TARGET
from highwater.functions.levels import to_risk_level
from highwater.functions.ratings import is_present
from highwater.functions.sql import aggregate


def get_latest_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the latest non-missing target for each request, breaking ties by the larger value."""
    latest_target_expr = f"max(struct(reported_at, {TARGET})).{TARGET}"
    return aggregate(
        outcomes_df.filter(is_present(TARGET)),
        ["request_id"],
        {TARGET: latest_target_expr},
    )


def with_outcome(
    requests_df: DataFrame, outcomes_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Append `actual`, the risk level of the latest outcome, to a DataFrame with one row per request."""
    return requests_df.join(
        get_latest_outcomes(outcomes_df).selectExpr(
            "request_id", f"{to_risk_level()} AS actual"
        ),
        "request_id",
        how,
    )

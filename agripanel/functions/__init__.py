"""Column expressions and distributed quantiles."""

from agripanel.functions.quantiles import approx_quantiles, exact_quantiles, quantiles
from agripanel.functions.scalar import (
    abs_pct_error,
    decade_round,
    forecast_horizon,
    is_missing,
    is_test_row,
    log_target,
    restore_target,
    row_digest,
    scale_units,
    split_hash,
    zero_to_null,
)

__all__ = [
    "abs_pct_error",
    "approx_quantiles",
    "decade_round",
    "exact_quantiles",
    "forecast_horizon",
    "is_missing",
    "is_test_row",
    "log_target",
    "quantiles",
    "restore_target",
    "row_digest",
    "scale_units",
    "split_hash",
    "zero_to_null",
]

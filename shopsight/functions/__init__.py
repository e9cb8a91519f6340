"""Column-expression helpers shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation.
"""

from shopsight.functions.columns import (
    attach_scalars,
    broadcast_checked,
    distributed_row_number,
    hash_fraction,
    hash_slot,
    in_stable_order,
    round_half_even,
    safe_ratio,
    whole_days_between,
)

__all__ = [
    "attach_scalars",
    "broadcast_checked",
    "distributed_row_number",
    "hash_fraction",
    "hash_slot",
    "in_stable_order",
    "round_half_even",
    "safe_ratio",
    "whole_days_between",
]

"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from tidewater.functions.columns import (
    binary_counts_metrics,
    finite,
    finite_number,
    jaccard_from_sizes,
    letter_tokens,
    pearson,
    present,
    seconds_between,
    stable_uniform,
)

__all__ = [
    "binary_counts_metrics",
    "finite",
    "finite_number",
    "jaccard_from_sizes",
    "letter_tokens",
    "pearson",
    "present",
    "seconds_between",
    "stable_uniform",
]

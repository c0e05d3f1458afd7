"""Column functions shared by the operators."""

from cartlake.functions.columns import fold_name, percent, range_bucket

__all__ = ["fold_name", "percent", "range_bucket"]

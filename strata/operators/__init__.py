"""DataFrame to DataFrame operators of the pipeline stages."""
from strata.operators.merge import collapse_runs, upsert
from strata.operators.quality import guard_non_empty, row_count
from strata.operators.transforms import align_to_schema, rename_columns, stamp_audit

__all__ = [
    "align_to_schema",
    "collapse_runs",
    "guard_non_empty",
    "rename_columns",
    "row_count",
    "stamp_audit",
    "upsert",
]

"""SQL fragments shared by the DuckDB statements that restate each job's result.

They restate, in plain SQL over the same tables, what the Spark jobs
compute, so tests can compare the two.
"""

# Canonical outcome class of the raw Status value: trimmed, case-folded,
# matched to Dropout / Enrolled / Graduate, otherwise NULL.
CLASS_OF_STATUS = (
    r"CASE lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) "
    r"WHEN 'dropout' THEN 'Dropout' WHEN 'enrolled' THEN 'Enrolled' WHEN 'graduate' THEN 'Graduate' END"
)


def clean(col: str) -> str:
    """A double column with NaN read as NULL."""
    return f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END"


def unpivot_clean(cols, table: str = "learners", keys=()) -> str:
    """Long form ``(keys..., column_name, value)`` of ``cols`` as doubles, NaN and NULL dropped."""
    key_sel = "".join(f"{k}, " for k in keys)
    parts = [
        f"SELECT {key_sel}'{c}' AS column_name, {clean(c)} AS value FROM {table}"
        for c in cols
    ]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE value IS NOT NULL"

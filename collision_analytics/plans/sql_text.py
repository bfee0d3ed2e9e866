"""SQL fragments shared by the reference SQL kept beside each analysis.

The reference SQL states each analysis in its plain form (joins that
build every pair, no pre-aggregation) over the raw extracts, registered
as views named after the tables.  It is written for DuckDB so tests can
compare the Spark plans with an independent engine.
"""

# Numeric text: blanks, optional sign, digits, blanks; anything else is NULL.
WHOLE_RE = r"'^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$'"
DECIMAL_RE = r"'^[ \t\n\r\f\v]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\r\f\v]*$'"


def num(column: str, sql_type: str = "INTEGER") -> str:
    """SQL reading ``column`` as numeric text."""
    return f"TRY_CAST(regexp_extract({column}, {WHOLE_RE}, 1) AS {sql_type})"


def dec(column: str) -> str:
    return f"TRY_CAST(regexp_extract({column}, {DECIMAL_RE}, 1) AS DOUBLE)"


def quoted_list(values) -> str:
    """SQL text literals for an IN list."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)

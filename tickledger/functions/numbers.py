"""Numeric reading of value text.

Values are stored verbatim. Where a report needs a number, it takes the
longest numeric prefix after leading white space ('12abc' counts 12), 0 when
there is none ('nan' counts 0), and keeps null as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
WS = "[\\t\\n\\x0B\\f\\r ]"
# Signed decimal with optional fraction and exponent: [+-]D[.D] or [+-].D, then e[+-]D.
NUMBER = "[+-]?(?:[0-9]+(?:[.][0-9]+)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"

NUMBER_PREFIX_RE = f"^{WS}*({NUMBER})"
CLEAN_NUMBER_RE = f"^{WS}*{NUMBER}{WS}*\\z"


def number(value: Column) -> Column:
    """Double from the numeric prefix of value; 0.0 without one; null for null."""
    prefix = F.regexp_extract(value, NUMBER_PREFIX_RE, 1)
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.nullif(prefix, F.lit("")).try_cast("double"), F.lit(0.0))
    )


def is_clean_number(value: Column) -> Column:
    """True when the whole text is one number with optional surrounding white space."""
    return F.coalesce(value.rlike(CLEAN_NUMBER_RE), F.lit(False))


def number_sql(expr: str) -> str:
    """The same reading of value text as a DuckDB SQL expression."""
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract({expr}, "
        f"'^{WS}*({NUMBER})', 1), '') AS DOUBLE), 0.0) END)"
    )


def clean_number_sql(expr: str) -> str:
    """DuckDB SQL: the whole text is one number with optional surrounding white space."""
    return f"COALESCE(regexp_matches({expr}, '^{WS}*{NUMBER}{WS}*$'), false)"

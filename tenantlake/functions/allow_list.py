"""Allow-list validation of identifiers and SQL expressions in mapping tables before execution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from tenantlake.functions.readable import is_full_match

ALLOWED_FUNCTIONS = (
    "UPPER",
    "LOWER",
    "TRIM",
    "COALESCE",
    "NULLIF",
    "ROUND",
    "CONCAT",
    "CAST",
)

# SQL keywords that can precede a parenthesis without being a function call.
_KEYWORDS = ("AND", "OR", "NOT", "IN", "BETWEEN", "CASE", "WHEN", "THEN", "ELSE")

_NAME = "[A-Za-z][A-Za-z0-9_]*"


def is_valid_identifier(name: Column) -> Column:
    """Check that ``name`` has only ASCII letters, digits and ``_``, and starts with a letter."""
    return is_full_match(name, _NAME).eqNullSafe(True)


def is_unsafe_expression(expr: Column) -> Column:
    """Check ``expr`` for ``;``, SELECT or a disallowed function call outside string literals."""
    disallowed_call = rf"(?<!\w)(?!(?:{'|'.join(ALLOWED_FUNCTIONS)})\()\w+\("
    return (
        _strip_string_literals(expr)
        .rlike(rf"(?i);|(?<!\w)SELECT(?!\w)|{disallowed_call}")
        .eqNullSafe(True)
    )


def may_hide_function_call(expr: Column) -> Column:
    """Check ``expr`` for syntax that could let a call bypass :func:`is_unsafe_expression`.

    Spark also accepts whitespace, comments or backticks before a call's parenthesis, as well as
    subqueries without SELECT. Escapes and double quotes would break string literal detection.
    """
    allowed_tokens = "|".join(ALLOWED_FUNCTIONS + _KEYWORDS)
    spaced_call = rf"(?<!\w)(?!(?:{allowed_tokens})\s)\w+\s+\("
    subquery = r"\(\s*(?:FROM|TABLE|VALUES|WITH|MAP|REDUCE)(?!\w)"
    is_suspicious = _strip_string_literals(expr).rlike(
        rf'(?i)["`]|--|/\*|[^ -~\s]|{spaced_call}|{subquery}'
    )
    return (is_suspicious | expr.contains("\\")).eqNullSafe(True)


def _strip_string_literals(expr: Column) -> Column:
    return regexp_replace(expr, "'[^']*'", "''")

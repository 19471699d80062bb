"""SQL helpers for literals, null handling and lenient numeric parsing."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
NO_ACCOUNT = "-1"
MIN_LONG = f"{-(2**63)}L"
MAX_LONG = f"{2**63 - 1}L"

_PLAIN_TEXT = re.compile(r"[\w @.-]*", re.ASCII)
_DECIMAL_TEXT = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def literal(value: str | float | bool | None) -> str:
    """Build a SQL literal, hex-encoding unsafe strings to prevent SQL injection and variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def array_literal(values: Sequence, data_type: str) -> str:
    """Build a large numeric array that Spark constant-folds, avoiding the per-element analysis of ``array(...)``."""
    return f"from_json('{json.dumps(values, separators=(',', ':'))}', '{data_type}')"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def alias_exprs(exprs: Mapping[str, str]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of column names to expressions."""
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]


def columns(exprs: Mapping[str, str]) -> list[Column]:
    """Build ``groupBy`` or ``agg`` arguments from a mapping of column names to expressions."""
    return [F.expr(expr) for expr in alias_exprs(exprs)]


def replace_column_exprs(
    column_names: Iterable[str], exprs: Mapping[str, str]
) -> list[str]:
    """Build ``selectExpr`` arguments that replace or append columns, preserving the existing column order."""
    return alias_exprs({**{name: quoted(name) for name in column_names}, **exprs})


def stack_rows(rows: Sequence[Mapping[str, str]]) -> str:
    """Build a generator that emits one row per mapping of column names to expressions. Missing columns are null."""
    column_names = list(dict.fromkeys(name for row in rows for name in row))
    structs = (
        ", ".join(f"'{name}', {row.get(name, 'NULL')}" for name in column_names)
        for row in rows
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )


def integers_between(low: str, high: str) -> str:
    """Return an array of the integers strictly between ``low`` and ``high``, or null if there are none."""
    return f"if({high} - ({low}) > 1, sequence({low} + 1, {high} - 1), NULL)"


def pushdown_barrier(expr: str) -> str:
    """Wrap an expensive expression in a generator so that predicate pushdown cannot inline it into each filter."""
    return f"explode(array({expr}))"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal string as a finite double, or return null.

    A plain cast would also accept ``15d``, ``nan`` or hexadecimal.
    """
    return finite_or_null(
        f"if({text} RLIKE r'{_DECIMAL_TEXT}', try_cast({text} AS double), NULL)"
    )


def round_half_up(expr: str, decimals: int) -> str:
    """Round a small non-negative double half up, avoiding the BigDecimal conversion in ``round``."""
    return f"(floor(({expr}) * 1e{decimals}D + 0.5D) / 1e{decimals}D)"


def hash_sample(hash_expr: str, fraction: float) -> str:
    """Build a predicate matching a fraction of all 64-bit hashes. Unlike ``sample``, it ignores partitioning."""
    return (
        "true" if fraction >= 1 else f"{hash_expr} < {int(fraction * 2**64) - 2**63}L"
    )


def category(text: str) -> str:
    """Replace null and empty categorical values with ``UNKNOWN``."""
    return f"if({text} <> '', {text}, '{UNKNOWN}')"


def account_key(account: str) -> str:
    """Return the account grouping key, using a shared placeholder for null accounts."""
    return f"coalesce({account}, '{NO_ACCOUNT}')"


def is_real_account(account: str) -> str:
    """Check that the account is not null, empty or the placeholder."""
    return f"({account} NOT IN ('', '{NO_ACCOUNT}'))"

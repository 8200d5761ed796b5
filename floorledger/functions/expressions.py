"""SQL expression helpers and aggregates shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each total column to its source measure.
TOTALS = {"turnover": "turnover_sum", "revenue": "gmp_sum", "games": "games_played_sum"}


def aliased_exprs(**sql: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [F.expr(f"{expression} AS {name}") for name, expression in sql.items()]


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sum_measures() -> list[Column]:
    """Return exact sums of the three measures. Nulls are ignored, and a sum is null if all its inputs are null."""
    return aliased_exprs(
        **{total: f"sum({measure})" for total, measure in TOTALS.items()}
    )


def sum_subtotals() -> list[Column]:
    """Return sums that roll up the :func:`sum_measures` columns to a coarser grain."""
    return aliased_exprs(**{total: f"sum({total})" for total in TOTALS})

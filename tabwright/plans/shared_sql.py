"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define each job's expected result as simply as possible, using brute force where
that is clearest. They are used to validate the jobs on small tables and are never run by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def finite_or_null(columns: Iterable[str]) -> str:
    """Build a select list that casts the columns to double and replaces NaN and infinite values with null."""
    return render_per_column(
        "CASE WHEN isfinite(@::DOUBLE) THEN @::DOUBLE END AS @", columns
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return render_per_column("@ IS NOT NULL", columns, " AND ")


def null_count(columns: Iterable[str]) -> str:
    """Build an expression that counts the null columns in each row."""
    return render_per_column("(@ IS NULL)::INT", columns, " + ")


def cells(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots the columns into ``feature`` and ``value``, keeping the original columns."""
    return (
        "("
        + render_per_column(
            f"SELECT *, '@' AS feature, @::DOUBLE AS value FROM {table}",
            columns,
            " UNION ALL ",
        )
        + ")"
    )


def fit_transform(
    table: str,
    columns: Iterable[str],
    fit_expr: str,
    transform_expr: str,
    group_col: str = "",
) -> str:
    """Build a query that fits statistics on the ``is_train`` rows and transforms the columns of all rows.

    ``transform_expr`` refers to the result of ``fit_expr`` as ``fit.@``. If ``group_col`` is set, the
    statistics are fitted per group, and rows with no matching group are dropped.
    """
    fit_query = f"SELECT {f'{group_col}, ' if group_col else ''}{render_per_column(f'{fit_expr} AS @', columns)} FROM {table} WHERE is_train GROUP BY ALL"
    join_condition = f"t.{group_col} = fit.{group_col}" if group_col else "true"
    return f"SELECT t.* REPLACE ({render_per_column(f'{transform_expr} AS @', columns)}) FROM {table} t JOIN ({fit_query}) fit ON {join_condition}"


def filled(table: str, columns: Iterable[str]) -> str:
    """Build a query that imputes nulls with the training median."""
    return fit_transform(table, columns, "median(@)", "coalesce(t.@, fit.@)")


def clipped(table: str, columns: Iterable[str], group_col: str = "") -> str:
    """Build a query that winsorises values at the 5th and 95th percentiles of the training rows."""
    transform_expr = "CASE WHEN t.@ < fit.@[1] THEN fit.@[1] WHEN t.@ > fit.@[2] THEN fit.@[2] ELSE t.@ END"
    return fit_transform(
        table, columns, "quantile_cont(@, [0.05, 0.95])", transform_expr, group_col
    )


def normalise(table: str, columns: Iterable[str]) -> str:
    """Build a query that divides values by the training maximum."""
    return fit_transform(
        table, columns, "max(@)", "t.@ / CASE WHEN fit.@ = 0 THEN 1 ELSE fit.@ END"
    )


def standardise(table: str, columns: Iterable[str], group_col: str = "") -> str:
    """Build a query that converts values to z-scores using the training mean and standard deviation."""
    transform_expr = (
        "CASE WHEN fit.@[3] = 0 THEN t.@ - t.@ ELSE (t.@ - fit.@[1]) / fit.@[2] END"
    )
    return fit_transform(
        table,
        columns,
        "[avg(@), stddev_pop(@), max(@) - min(@)]",
        transform_expr,
        group_col,
    )


def distance(columns: Iterable[str], p: str = "2") -> str:
    """Build an expression for the Minkowski distance between rows ``a`` and ``b``, ignoring null columns."""
    return f"pow({render_per_column(f'coalesce(pow(abs(a.@ - b.@), {p}), 0)', columns, ' + ')}, 1 / {p})"


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half to even to two decimal places using integer arithmetic."""
    quotient = f"(10000 * {numerator} // {denominator})"
    twice_remainder = f"(2 * (10000 * {numerator} % {denominator}))"
    return f"({quotient} + ({twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 = 1))::INT) / 100"


def pearson(a: str, b: str) -> str:
    """Build aggregates for the number of complete pairs and their Pearson correlation (null if undefined)."""
    return f"count({a} + {b}) AS n_pairs, CASE WHEN isfinite(corr({a}, {b})) THEN corr({a}, {b}) END AS r"


QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3"
SUMMARY_STATS = (
    f"avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value, {QUARTILES},"
    " max(value) AS max_value"
)

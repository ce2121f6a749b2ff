"""Money fragments for the DuckDB SQL kept beside the reports.

That SQL states each report's result independently of Spark and is used
by the tests. DuckDB divides decimals as doubles, so money is
handled in integer cents: ``S`` is the exact sum in cents and ``N`` the
number of summed values; halves-away-from-zero of ``S / N`` is
``sign(S) * ((2|S| + N) // 2N)``, and halves-to-even adds one to
``|S| // N`` when twice the remainder exceeds ``N``, or equals it with an
odd quotient.
"""


def cents(expr: str) -> str:
    """Exact cents of a whole-cent double."""
    return f"CAST(round(({expr}) * 100) AS HUGEINT)"


def total(expr: str) -> str:
    """Exact sum of a money expression, as a double."""
    return f"(CAST(sum({cents(expr)}) AS DOUBLE) / 100)"


def line_total(quantity: str, price: str) -> str:
    """Exact sum of quantity times price, as a double."""
    return f"(CAST(sum(CAST({quantity} AS HUGEINT) * {cents(price)}) AS DOUBLE) / 100)"


def half_up_mean(expr: str) -> str:
    """Mean of a money expression, halves away from zero."""
    s, n = f"sum({cents(expr)})", f"count({expr})"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE "
            f"CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100 END)")


def half_even_ratio(s: str, n: str) -> str:
    """``s / n`` in cents with halves to even, as a double in units."""
    q, r = f"(abs({s}) // ({n}))", f"(abs({s}) % ({n}))"
    bump = f"(CASE WHEN 2 * {r} > ({n}) OR (2 * {r} = ({n}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN ({n}) = 0 THEN NULL ELSE "
            f"CAST(sign({s}) * ({q} + {bump}) AS DOUBLE) / 100 END)")


def half_even_mean(expr: str) -> str:
    """Mean of a money expression, halves to even."""
    return half_even_ratio(f"sum({cents(expr)})", f"count({expr})")

"""Scalar column functions: placeholder cleaning, lenient casts, keys, rounding.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The raw files mark a missing value with this exact text.
PLACEHOLDER = "?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c, token: str = PLACEHOLDER) -> Column:
    """NULL where the text is exactly ``token``; no trimming, other values unchanged."""
    c = _col(c).cast("string")
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def lenient_int(c) -> Column:
    """Text to integer, rounding half away from zero; junk and '?' give NULL.

    A direct ``try_cast`` to int returns NULL for '12.0', so the value goes
    through a scale-0 decimal, whose cast rounds half up (away from zero).
    """
    return F.trim(_col(c).cast("string")).try_cast("decimal(38,0)").try_cast("int")


def number(text: Column) -> Column:
    """Decimal notation as a double, anything else NULL; a bare cast also takes '3d' and '0x1p3'."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def strict_double(c, token: str = PLACEHOLDER) -> Column:
    """'?' becomes NULL, any other text must be a number: junk fails the job."""
    cleaned = sentinel_to_null(c, token)
    return F.when(cleaned.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(number(cleaned),
                   F.raise_error(F.concat(F.lit("not a number: '"), cleaned, F.lit("'")))
                   .cast("double")))


def surrogate_key(*cols) -> Column:
    """Parts joined by '-'; NULL when any part is NULL (``concat`` semantics)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def normalize_band(c, token: str = PLACEHOLDER) -> Column:
    """Deprivation band: '?' or NULL gives NULL; a missing trailing '%' is added."""
    cleaned = sentinel_to_null(c, token)
    return F.when(cleaned.endswith("%"), cleaned).otherwise(F.concat(cleaned, F.lit("%")))


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero on the double's binary value.

    ``F.round`` rounds the decimal rendering (64.085 -> 64.09); scaling first
    keeps the binary value (64.08499.. -> 64.08), as SQL engines do on doubles.
    """
    scale = float(10 ** digits)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_even(c, digits: int) -> Column:
    """Round half to even, as NumPy does."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def late_flag(submitted, due) -> Column:
    """1 when submitted strictly after the due day, both known; else 0."""
    s, d = _col(submitted), _col(due)
    return F.when(s.isNotNull() & d.isNotNull() & (s > d), F.lit(1)).otherwise(F.lit(0))


# Outcomes that count as a pass and as a fail for the training label.
PASS_RESULTS = ["Pass", "Distinction"]
FAIL_RESULTS = ["Fail", "Withdrawn"]


def pass_label(result, unknown_as_zero: bool = False) -> Column:
    """1 for a pass outcome, 0 for a fail outcome, else NULL (or 0 when asked)."""
    r = _col(result)
    lab = F.when(r.isin(PASS_RESULTS), F.lit(1))
    if unknown_as_zero:
        return lab.otherwise(F.lit(0))
    return lab.when(r.isin(FAIL_RESULTS), F.lit(0))


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


_EULER_GAMMA = 0.5772156649015329
# digamma(n) for n = 1..6, from -gamma plus the harmonic numbers.
_SMALL_DIGAMMA = [-_EULER_GAMMA + sum(1.0 / j for j in range(1, n)) for n in range(1, 7)]


def digamma_int(c) -> Column:
    """Digamma of a positive whole number, as a JVM-side expression.

    Exact harmonic sums below 7, the asymptotic series (error < 1e-9) above.
    """
    x = _col(c).cast("double")
    series = (F.log(x) - 1.0 / (2.0 * x) - 1.0 / (12.0 * x * x)
              + 1.0 / (120.0 * F.pow(x, 4)) - 1.0 / (252.0 * F.pow(x, 6)))
    expr = F.when(x >= 7, series)
    for n, value in enumerate(_SMALL_DIGAMMA, start=1):
        expr = expr.when(x == n, F.lit(value))
    return expr


def digamma_scalar(n: int) -> float:
    """Python digamma of a positive whole number (for small tests and checks)."""
    if n < 7:
        return _SMALL_DIGAMMA[n - 1]
    x = float(n)
    return (math.log(x) - 1 / (2 * x) - 1 / (12 * x * x)
            + 1 / (120 * x ** 4) - 1 / (252 * x ** 6))

"""Standard normal distribution as Spark column expressions, in double precision.

Spark has no erf or erfc.  With t = 2 / (2 + z), erfc(z) = t exp(-z^2 + p(t))
for z >= 0, where p is smooth; a polynomial fitted to it once, on import,
leaves a relative error near 1e-13 out to the far tail.  It is plain
arithmetic, so it stays inside generated code.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _scaled_erfc(z: float) -> float:
    """exp(z^2) erfc(z) for z >= 0; a continued fraction where erfc itself gets tiny."""
    if z < 2:
        return math.exp(z * z) * math.erfc(z)
    tail = z
    for k in range(400, 0, -1):
        tail = z + k / 2 / tail
    return 1 / (tail * math.sqrt(math.pi))


def _fit(degree: int = 28, nodes: int = 200) -> list[float]:
    """Coefficients of p in x = 2t - 1, lowest power first."""
    x = np.cos(np.pi * (np.arange(nodes) + 0.5) / nodes)
    p = [math.log(_scaled_erfc(2 / t - 2) / t) for t in (x + 1) / 2]
    return np.polynomial.chebyshev.cheb2poly(np.polynomial.chebyshev.chebfit(x, p, degree)).tolist()


COEFFICIENTS = _fit()


def erfc(x: Column) -> Column:
    z = F.abs(x)
    t = F.lit(2.0) / (F.lit(2.0) + z)
    at = F.lit(2.0) * t - F.lit(1.0)
    p = F.lit(COEFFICIENTS[-1])
    for c in reversed(COEFFICIENTS[:-1]):
        p = F.lit(c) + at * p
    tail = t * F.exp(-z * z + p)
    return F.when(x >= 0, tail).otherwise(F.lit(2.0) - tail)


def norm_sf(z: Column) -> Column:
    """1 - Phi(z), computed without cancellation."""
    return F.lit(0.5) * erfc(z / F.lit(math.sqrt(2.0)))

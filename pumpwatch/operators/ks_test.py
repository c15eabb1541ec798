"""How likely a two-sample Kolmogorov-Smirnov statistic is when nothing has changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def ks_pvalue(n: int, m: int, statistic: float) -> float:
    """Share of all ways to interleave ``n`` and ``m`` distinct values whose statistic is at least ``statistic``.

    An interleaving is a path of n steps up and m steps right. Step by step, this keeps the
    share of paths to each point that have stayed below the statistic, which is exact at any
    size; the time grows with (n + m) n.
    """
    reach = round(statistic * n * m)
    up = np.arange(n + 1)
    inside = np.zeros(n + 1)
    inside[0] = reach > 0
    for steps in range(1, n + m + 1):
        right = steps - up
        before = np.concatenate(([0.0], inside[:-1]))
        inside = (before * up + inside * right) / steps
        inside[(right < 0) | (right > m) | (np.abs(up * m - right * n) >= reach)] = 0
    return float(1 - inside[n])


def ks_pvalue_column(n: Column | str, m: Column | str, statistic: Column | str) -> Column:
    """``ks_pvalue`` for the few rows of a report; NULL where the statistic is."""

    @F.pandas_udf("double")
    def worked_out(n: pd.Series, m: pd.Series, statistic: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(s) else ks_pvalue(int(a), int(b), s) for a, b, s in zip(n, m, statistic)], dtype="float64")

    return worked_out(n, m, statistic)

"""Chi-square independence tests of categorical features against a class label.

The contingency counts are a DataFrame aggregation over sparse ``(row, idx, value)``
entries: non-zero values are counted directly and the zero category of each feature
is derived from the class sizes, so a feature may take any number of distinct values.
Only the final p-value, one per feature, is computed in Python.
"""

from __future__ import annotations

import math
import sys
from itertools import count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.text import exact_sum


def upper_regularized_gamma(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), by series for small x, else a continued fraction."""
    if x <= 0.0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        while True:
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_survival(statistic: float, dof: float) -> float:
    """P(X > statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if dof <= 0:
        return 1.0
    return upper_regularized_gamma(dof / 2.0, statistic / 2.0)


# The p-value helper runs inside Python workers; shipping this module's functions by
# value lets workers run it without the package installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _chi2_pvalue_column(stat, dof):
    """Arrow-batched p-values of one batch of (statistic, dof) pairs."""

    def pvalues(s: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series([chi2_survival(float(a), float(b)) for a, b in zip(s, d)])

    return F.pandas_udf(pvalues, T.DoubleType())(stat, dof)


def chi_square_tests(entries: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``(idx, statistic, dof, p_value)`` per feature, treating each distinct value
    (zero included) as a category and the label as the other variable.

    ``entries`` holds ``(key, idx, value)`` for non-zero values; ``labels`` holds
    ``(key, label)`` for every row, including rows with no entries. Labels are 0/1.
    """
    sizes = {
        "c0": labels.select(F.count_if(F.col("label") == 0)).scalar(),
        "c1": labels.select(F.count_if(F.col("label") == 1)).scalar(),
    }
    nz = (
        entries.join(labels, key)
        .groupBy("idx", "value")
        .agg(F.count_if(F.col("label") == 0).alias("o0"), F.count_if(F.col("label") == 1).alias("o1"))
    )
    zero = (
        nz.groupBy("idx")
        .agg(F.sum("o0").alias("s0"), F.sum("o1").alias("s1"))
        .withColumns(sizes)
        .select("idx", F.lit(0.0).alias("value"), (F.col("c0") - F.col("s0")).alias("o0"),
                (F.col("c1") - F.col("s1")).alias("o1"))
        .where((F.col("o0") + F.col("o1")) > 0)
    )
    cells = nz.unionByName(zero).withColumns(sizes)
    n = F.col("c0") + F.col("c1")
    r = F.col("o0") + F.col("o1")
    e0 = r * F.col("c0") / n
    e1 = r * F.col("c1") / n
    term = F.try_divide((F.col("o0") - e0) ** 2, e0) + F.try_divide((F.col("o1") - e1) ** 2, e1)
    two_classes = (F.col("c0") > 0) & (F.col("c1") > 0)
    per_feature = cells.groupBy("idx").agg(
        exact_sum(F.when(two_classes, term).otherwise(0.0)).alias("statistic"),
        ((F.count("*") - 1) * F.when(F.first(two_classes), 1).otherwise(0)).alias("dof"),
    )
    stat = F.when(F.col("dof") > 0, F.col("statistic")).otherwise(0.0)
    return per_feature.select("idx", stat.alias("statistic"), "dof",
                              _chi2_pvalue_column(stat, F.col("dof").cast("double")).alias("p_value"))

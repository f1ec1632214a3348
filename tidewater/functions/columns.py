"""Reusable column expressions.

Spark compares NaN as larger than every number, so ``NaN > 0.1`` is true; every numeric
check here first turns NaN into a failed test. ANSI mode is assumed on, so divisions use
``try_divide`` and string parsing uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in a text feed: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_TWO_POW_53 = float(2**53)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN (integers are never NaN)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def finite(c: str | Column) -> Column:
    """True when a double is non-null, not NaN and not infinite."""
    c = _col(c)
    return present(c) & (F.abs(c) < F.lit(float("inf")))


def finite_number(text: str | Column) -> Column:
    """Parse decimal text into a finite double, or null.

    Words such as ``NaN``, ``INF`` or ``n/a``, blanks, and numbers that overflow a
    double (``1e400``) all give null.
    """
    text = _col(text)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(finite(value), value)


def stable_uniform(seed: int | Column, *cols: str | Column) -> Column:
    """A number in [0, 1) that depends only on the given columns and the seed.

    It is the same however the data is partitioned, so samples and splits drawn from
    it are repeatable. 53 bits of a 64-bit xxhash of (seed, cols) are used. The seed
    may be a column, for instance a lambda variable that numbers sampling steps.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    h = F.xxhash64(seed_col.cast("bigint"), *[_col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_TWO_POW_53)


def letter_tokens(text: str | Column) -> Column:
    """Maximal runs of ASCII letters, lower-cased after extraction, in text order.

    Lower-casing afterwards keeps characters such as the Kelvin sign, which would
    lower-case to an ASCII ``k``, out of the tokens.
    """
    runs = F.regexp_extract_all(_col(text), F.lit("[a-zA-Z]+"), 0)
    return F.transform(F.coalesce(runs, F.array().cast("array<string>")), lambda t: F.lower(t))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate; null for fewer than two rows or a constant."""
    x, y = _col(x), _col(y)
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def jaccard_from_sizes(shared: str | Column, size_a: str | Column, size_b: str | Column) -> Column:
    """|A and B| / |A or B| from the intersection and the two set sizes."""
    shared = _col(shared)
    return F.try_divide(shared.cast("double"), _col(size_a) + _col(size_b) - shared)


def binary_counts_metrics(label: str | Column, prediction: str | Column) -> list[Column]:
    """Aggregates for a 0/1 classifier with class 1 positive.

    Gives tp, fp, fn, tn, accuracy, precision, recall and f1 = tp / (tp + (fp + fn) / 2);
    a ratio whose denominator is zero is null.
    """
    y, p = _col(label), _col(prediction)
    tp = F.count_if((y == 1) & (p == 1))
    fp = F.count_if((y == 0) & (p == 1))
    fn = F.count_if((y == 1) & (p == 0))
    tn = F.count_if((y == 0) & (p == 0))
    return [
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        F.try_divide((tp + tn).cast("double"), tp + fp + fn + tn).alias("accuracy"),
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
        F.try_divide(tp.cast("double"), tp + (fp + fn) / 2.0).alias("f1"),
    ]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from one timestamp to another, with their fractions."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return (end - start).cast("interval second").cast("decimal(18,6)")

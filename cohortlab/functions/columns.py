"""Column helpers shared by every operator.

Feature names are data: they can hold dots and spaces, so every reference to a
feature goes through :func:`col`, which quotes it as a single column name and
never as a struct path.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWO_POW_52 = float(2 ** 52)

# A decimal number, optionally signed, optionally in exponent form, such as
# "12", "-0.5", ".25", "1.2e3".  Checked before casting because a plain cast
# also accepts words such as "Infinity" or suffixes such as "1.5d".
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def quote(name: str) -> str:
    """Quote a column name so dots and spaces are part of the name."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by exact name."""
    return F.col(quote(name))


def is_finite(c: Column) -> Column:
    """True when the value is present and neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))


def finite_or_null(c: Column) -> Column:
    """The value when finite, else NULL (NaN and infinities become NULL)."""
    return F.when(is_finite(c), c)


def finite_or_zero(c: Column) -> Column:
    """The value when finite, else 0.0."""
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def parse_decimal(text: Column) -> Column:
    """Parse trimmed text as a finite decimal number; anything else is NULL."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return finite_or_null(value)


def double_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the double-typed columns, in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.DoubleType) and f.name not in skip]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of all numeric columns (integers, decimals, floats), in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def require_columns(df: DataFrame, names: Sequence[str], what: str = "table") -> None:
    """Fail with the missing names when the table lacks any of them."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {missing}")


def _hex_uniform(digest: Column, start: int) -> Column:
    """Uniform in (0, 1) from 13 hex digits (52 bits) of a digest."""
    bits = F.conv(F.substring(digest, start, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(TWO_POW_52)


def keyed_digest(seed: int, purpose: str, *keys: Column | str) -> Column:
    """md5 of 'seed|purpose|key...'; the source of all keyed randomness."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    parts += [k if isinstance(k, Column) else col(k) for k in keys]
    return F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))


def keyed_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform draw in (0, 1) fixed by the seed, a purpose tag and the keys.

    Unlike ``rand(seed)`` it does not depend on partitioning or on the order in
    which rows arrive, so reruns and recomputation after a lost executor give
    the same value.
    """
    return _hex_uniform(keyed_digest(seed, purpose, *keys), 1)


def keyed_gaussian(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A standard normal draw fixed by the keys (Box-Muller on one digest)."""
    digest = keyed_digest(seed, purpose, *keys)
    u1 = _hex_uniform(digest, 1)
    u2 = _hex_uniform(digest, 14)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def long_form(df: DataFrame, keys: Sequence[str], features: Sequence[str],
              name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot feature columns into (keys..., feature, value) rows."""
    pairs = [F.struct(F.lit(f).alias(name), col(f).cast("double").alias(value))
             for f in features]
    return (df.select(*[col(k) for k in keys], F.explode(F.array(*pairs)).alias("_kv"))
              .select(*[col(k) for k in keys], F.col("_kv")[name].alias(name),
                      F.col("_kv")[value].alias(value)))

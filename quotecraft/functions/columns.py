"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotecraft.spec import CAR_VALUE_LETTERS, KEY, OPTION_LEVELS, SPLIT_SEED, SPLIT_TRAIN_SHARE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordinal_code(c: str | Column, levels: str = CAR_VALUE_LETTERS) -> Column:
    """1-based position of the value among ``levels``; anything else is null.

    The match is exact: case and blanks matter, so ``'E'`` or ``' e'`` is null.
    """
    mapping = F.create_map(*[x for i, v in enumerate(levels, 1) for x in (F.lit(v), F.lit(i))])
    return F.try_element_at(mapping, col(c)).cast("int")


def is_valid_ordinal(c: str | Column, levels: str = CAR_VALUE_LETTERS) -> Column:
    return col(c).isin(*levels)


def split_bucket(key: str | Column = KEY, seed: int = SPLIT_SEED, buckets: int = 10000) -> Column:
    """Bucket of a key from a seeded MD5 digest, independent of layout and row order.

    The first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    number, modulo ``buckets``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (head % F.lit(buckets)).cast("int")


def in_training(
    key: str | Column = KEY,
    seed: int = SPLIT_SEED,
    share: float = SPLIT_TRAIN_SHARE,
    buckets: int = 10000,
) -> Column:
    """True for keys in the training part of the seeded hash split."""
    return split_bucket(key, seed, buckets) < F.lit(int(round(share * buckets)))


def level_indicator(option: str | Column, level: int) -> Column:
    """1 where the option has ``level``, else 0 (also for null)."""
    return F.when(col(option) == F.lit(level), F.lit(1)).otherwise(F.lit(0))


def is_declared_level(option: str, option_levels: dict[str, tuple[int, ...]] = OPTION_LEVELS) -> Column:
    return F.col(option).isin(*option_levels[option])


def hour_of_time(c: str | Column) -> Column:
    """Hour of an ``HH:MM`` text (00..23); null for anything else."""
    text = col(c)
    ok = text.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")
    return F.when(ok, F.substring(text, 1, 2).cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")

"""Per-customer aggregation of quote histories.

Every customer-level feature is computed in a single ``groupBy`` on the key:
the option-level counts are conditional counts and the last quote is a
``max_by`` over a struct, so the history is shuffled once, with map-side
partial aggregation, and no indicator table is ever materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecraft.functions.columns import level_indicator
from quotecraft.operators.sequences import BLOCK_POSITIONS, with_running_counts
from quotecraft.spec import DEFAULT_SPEC, KEY, OPTION_LEVELS, ORDER, QuoteSpec


def level_count_aggs(option_levels: dict[str, tuple[int, ...]] = OPTION_LEVELS) -> list[Column]:
    """One conditional count per declared option level; null or undeclared adds nothing."""
    return [
        F.count_if(F.col(o) == F.lit(v)).alias(f"{o}_{v}")
        for o, levels in option_levels.items()
        for v in levels
    ]


def expand_indicators(
    df: DataFrame,
    option_levels: dict[str, tuple[int, ...]] = OPTION_LEVELS,
    keep: Sequence[str] = (KEY, ORDER),
) -> DataFrame:
    """Replace each option by one 0/1 column per declared level, ``<option>_<level>``.

    A null or undeclared value gives 0 in all of the option's columns.
    """
    return df.select(
        *keep,
        *[level_indicator(o, v).alias(f"{o}_{v}") for o, levels in option_levels.items() for v in levels],
    )


def option_counts(
    df: DataFrame, key: str = KEY, option_levels: dict[str, tuple[int, ...]] = OPTION_LEVELS
) -> DataFrame:
    """How many of each key's rows carry each declared option level."""
    return df.groupBy(key).agg(*level_count_aggs(option_levels))


def sum_by_key(df: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """Sum the named columns per key; nulls add nothing and an all-null group sums to 0.

    Rows with a null key are dropped. ``n_quotes`` counts each key's rows.
    """
    cols = list(columns)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_quotes"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"sum_{c}") for c in cols],
        )
    )


def last_row(order: str, columns: Sequence[str]) -> Column:
    """Aggregate giving the struct of ``columns`` from the row with the highest ``order``."""
    return F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order))


def first_row(order: str, columns: Sequence[str]) -> Column:
    """Aggregate giving the struct of ``columns`` from the row with the lowest ``order``."""
    return F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order))


def customer_table(
    history: DataFrame,
    spec: QuoteSpec = DEFAULT_SPEC,
    include_last: bool = True,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """One row per customer from a cleaned, deduplicated history.

    State, position, attributes, options and cost come from the row with the
    highest ``spec.order`` (the bought policy in a finished history). The
    option-level counts cover the whole history; with ``include_last=False``
    the last quote's own levels are taken out, so the purchase does not leak
    into the features that predict it, and a one-quote customer keeps all
    counts at 0. ``extra_keys`` (such as a dataset tag) group alongside the key.
    """
    last_cols = [spec.state, spec.order, *spec.attributes, *spec.options, spec.cost]
    grouped = history.groupBy(*extra_keys, spec.key).agg(
        last_row(spec.order, last_cols).alias("_last"),
        *level_count_aggs(spec.option_levels),
    )
    counts = []
    for o, levels in spec.option_levels.items():
        for v in levels:
            c = F.col(f"{o}_{v}")
            if not include_last:
                c = c - level_indicator(F.col(f"_last.{o}"), v).cast("long")
            counts.append(c.alias(f"{o}_{v}"))
    return grouped.select(
        *extra_keys,
        spec.key,
        F.col(f"_last.{spec.state}").alias(spec.state),
        F.col(f"_last.{spec.order}").alias(spec.order),
        *[F.col(f"_last.{a}").alias(a) for a in spec.attributes],
        *counts,
        *[F.col(f"_last.{o}").alias(o) for o in spec.options],
        F.col(f"_last.{spec.cost}").alias(spec.cost),
    )


def last_quotes(history: DataFrame, columns: Sequence[str], key: str = KEY, order: str = ORDER) -> DataFrame:
    """Each key's row with the highest ``order``, restricted to ``columns``."""
    cols = [c for c in columns if c != key]
    return history.groupBy(key).agg(last_row(order, cols).alias("_last")).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in cols]
    )


def history_snapshots(
    history: DataFrame,
    spec: QuoteSpec = DEFAULT_SPEC,
    keep: Sequence[str] = (),
    block_positions: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Each customer as they stood at every quote before the last, with the last quote as the label.

    One row per quote but the last of a cleaned, deduplicated history, in the
    columns of a customer table: state, position and attributes are the
    quote's own, counts cover the quotes up to it, and options and cost are
    those of the customer's last quote. Customers with one quote have no row.
    ``keep`` names further columns of the quote to keep.
    """
    levels = {f"{o}_{v}": F.col(o) == v for o, values in spec.option_levels.items() for v in values}
    label = [spec.order, *spec.options, spec.cost]
    rows = with_running_counts(history, spec.key, spec.order, levels, label, "_last", block_positions)
    return rows.where(F.col(spec.order) < F.col(f"_last.{spec.order}")).select(
        spec.key, spec.order, spec.state, *spec.attributes, *spec.counts, *[F.col(f"_last.{c}").alias(c) for c in label[1:]], *keep
    )

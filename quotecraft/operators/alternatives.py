"""The most probable combinations of independent choices.

Each option has its own model, which gives every level a probability. A
combination is as probable as the product over its options. Listing all
combinations grows exponentially with the options, so the best ones are built
up option by option: only beginnings that can still lead to one of the best
are carried on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Products of doubles are compared with this relative slack, so that rounding drops no tie.
SLACK = 1e-9


def most_probable_combinations(choices: Sequence[Column], k: int) -> Column:
    """The ``k`` most probable combinations of one level per choice, best first.

    Each choice is an array of ``struct(level int, p double)`` whose
    probabilities sum to 1. Gives an array of ``struct(p double, levels
    array<int>)``. Equally probable combinations are ordered by their levels.
    If there are fewer than ``k``, all are returned.

    A beginning is dropped when ``k`` others are more probable. While fewer
    than ``k`` are possible at all, none is dropped, so impossible
    combinations fill up the list in the right order too.
    """
    pair = "struct<p:double,levels:array<int>>"

    def extended(begun: Column, choice: Column) -> Column:
        grown = F.flatten(
            F.transform(
                begun,
                lambda b: F.transform(
                    choice, lambda c: F.struct((b["p"] * c["p"]).alias("p"), F.concat(b["levels"], F.array(c["level"])).alias("levels"))
                ),
            )
        )
        # The least of the k highest products; with fewer products all are kept.
        ranked = F.transform(F.array(grown), lambda g: F.struct(g.alias("all"), F.sort_array(g["p"], asc=False).alias("ps")))
        kept = F.transform(
            ranked,
            lambda r: F.filter(r["all"], lambda g: g["p"] >= F.coalesce(F.get(r["ps"], F.lit(k - 1)), F.lit(0.0)) * (1 - SLACK)),
        )
        return kept[0].cast(f"array<{pair}>")

    start = F.array(F.struct(F.lit(1.0).alias("p"), F.array().cast("array<int>").alias("levels"))).cast(f"array<{pair}>")
    found = F.aggregate(F.array(*choices), start, extended)
    ordered = F.array_sort(F.transform(found, lambda c: F.struct((-c["p"]).alias("n"), c["levels"].alias("levels"))))
    return F.transform(F.slice(ordered, 1, k), lambda c: F.struct((-c["n"]).alias("p"), c["levels"].alias("levels")))

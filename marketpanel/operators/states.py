"""Positions of rules with any number of states, such as long, flat and short.

A bar maps each position to the next one, whatever the position was. Such maps can be composed, so
a series is cut into pieces whose maps are composed apart from each other. A piece's first position
follows from the composed maps of the pieces before it, and its bars from that. Nothing holds more
than one piece, or one small map per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.series import by_key

PIECE = 64


def next_state(states: list[str], moves: dict[str, dict[str, Column]]) -> Column:
    """The map of one bar: for each state in order, the index of the state after the bar.

    ``moves[a][b]`` is true on bars that lead from ``a`` to ``b``; the first that holds counts, and
    without one, or with NULL, the state stays.
    """
    after = []
    for number, state in enumerate(states):
        target = F.lit(number)
        for name, condition in reversed(moves.get(state, {}).items()):
            target = F.when(condition, F.lit(states.index(name))).otherwise(target)
        after.append(target)
    return F.array(*after)


def positions(
    bars: DataFrame, states: list[str], moves: dict[str, dict[str, Column]], key: str = "code", order: str = "date"
) -> DataFrame:
    """``(key, order, position, changed)`` after each bar, starting from the first of ``states``."""
    number = (F.row_number().over(by_key(key, order)) - 1) / PIECE
    steps = bars.select(key, order, next_state(states, moves).alias("step")).withColumn("piece", F.floor(number))
    pieces = steps.groupBy(key, "piece").agg(F.array_sort(F.collect_list(F.struct(order, "step"))).alias("bars"))

    def follow(state: Column, bar: Column) -> Column:
        return F.get(bar["step"], state)

    whole = F.transform(
        F.array(*[F.lit(n) for n in range(len(states))]), lambda first: F.aggregate("bars", first, follow)
    )
    before = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    maps = pieces.withColumn("whole", whole).withColumn("earlier", F.collect_list("whole").over(before))
    first = F.aggregate("earlier", F.lit(0), lambda state, piece: F.get(piece, state))
    # every bar's state is appended to those before it in its piece
    path = F.aggregate(
        "bars", F.array(F.col("first")), lambda path, bar: F.array_append(path, follow(F.element_at(path, -1), bar))
    )
    rows = maps.withColumn("first", first).select(key, "bars", path.alias("path"))
    rows = rows.select(key, "path", F.posexplode("bars").alias("at", "bar"))
    state, previous = F.get("path", F.col("at") + 1), F.get("path", F.col("at"))
    names = F.array(*[F.lit(s) for s in states])
    return rows.select(key, F.col(f"bar.{order}").alias(order), F.get(names, state).alias("position"), (state != previous).alias("changed"))

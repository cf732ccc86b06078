"""How transactions depend on each other through the rows they change, and keys through being renamed.

`touches` has one row per changed row and transaction: the columns that name the row, and the LSN.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from mirrorlog.functions.columns import quote, quote_all
from mirrorlog.functions.envelope import DELETE, INSERT, LSN, SEQVAL, has_operation
from mirrorlog.operators.frames import union_all, filter_not_null
from mirrorlog.operators.graphs import connected_components, find_roots
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.operators.skew import (
    HotKeys,
    repartition_unless_skewed,
    salted_join,
    with_group_aggregate,
)
from mirrorlog.operators.timeline import Timeline, first_after


def group_connected_transactions(touches: DataFrame, row: Sequence[str]) -> DataFrame:
    """Each transaction with the least LSN and the size of the group that it shares rows with, at any remove.

    Linking each transaction to the first one on its row connects the same groups as linking all pairs.
    """
    hot = HotKeys.find(touches, row)
    first = with_group_aggregate(
        repartition_unless_skewed(touches, row, hot).distinct(),
        row,
        "dst",
        F.min(LSN),
        hot,
    )
    components = connected_components(
        touches.selectExpr(f"{LSN} AS node").distinct(),
        first.selectExpr(f"{LSN} AS src", "dst"),
        ScratchStore(touches.sparkSession),
    )
    return components.selectExpr(
        f"node AS {LSN}", "leader AS group_lsn", "size AS group_size"
    )


def find_dependent_transactions(
    touches: DataFrame, row: Sequence[str], is_origin: Column
) -> DataFrame:
    """The origins and all later transactions that built on their rows, with the fewest `hops` from an origin.

    This is a breadth-first search. A row affects everything after the earliest affected transaction on it, so
    each step carries one position per row instead of pairs of transactions. It passes on only the touches that can
    still be reached: those of other transactions, later than its earliest one.
    """
    scratch = ScratchStore(touches.sparkSession)
    hot_rows = HotKeys.find(touches, row)
    hot_transactions = HotKeys.find(touches, [LSN])
    marked = touches.distinct().withColumn("__reached", is_origin.eqNullSafe(True))
    levels: list[DataFrame] = []
    for hops in itertools.count():
        marked = scratch.save(marked)
        frontier = marked.filter("__reached")
        levels = scratch.extended(levels, frontier.select(LSN, lit(hops).alias("hops")))
        (earliest,) = frontier.agg(F.min(LSN)).first()
        if earliest is None:
            return union_all(levels).distinct()
        remaining = marked.filter(~col("__reached") & (col(LSN) > earliest)).drop(
            "__reached"
        )
        # Once saved, their true size is known, and a small frontier costs scans but no shuffle of what remains.
        tainted = scratch.save(frontier.groupBy(*row).agg(F.min(LSN).alias("__since")))
        later = salted_join(remaining, tainted, row, hot_rows).filter(
            f"{LSN} > __since"
        )
        reached = scratch.save(
            later.select(LSN, lit(True).alias("__reached")).distinct()
        )
        marked = salted_join(
            remaining, reached, [LSN], hot_transactions, "left"
        ).fillna(False, ["__reached"])


def find_key_changes(changes: DataFrame, scope: Sequence[str], code: str) -> DataFrame:
    """Each change of the key column `code` within `scope`, from `old_code` to `new_code`.

    The source logs a key change as a delete and an insert under one seqval.
    """
    key = struct(
        struct(*quote_all(scope)).alias("scope"), col(quote(code)).alias("code")
    )
    return (
        filter_not_null(changes.filter(has_operation(DELETE, INSERT)), [*scope, code])
        .groupBy(LSN, SEQVAL)
        .agg(
            F.max(when(has_operation(DELETE), key)).alias("old"),
            F.max(when(has_operation(INSERT), key)).alias("new"),
        )
        .filter("old.scope = new.scope AND old.code != new.code")
        .selectExpr(
            "old.scope.*", LSN, SEQVAL, "old.code AS old_code", "new.code AS new_code"
        )
    )


def with_final_code(moves: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow each of the `key_moves` through all `later_moves` of the same row to its `final_code`."""
    scratch = ScratchStore(moves.sparkSession)
    moves = scratch.save(moves)
    move = struct(LSN, SEQVAL, "new_code").alias("src")
    # On the timeline of a code, a move that arrives at it is succeeded by the next move that leaves it.
    visits = moves.select(
        *quote_all(scope),
        LSN,
        SEQVAL,
        move,
        expr("stack(2, old_code, true, new_code, false) AS (code, leaves)"),
    )
    successors = (
        Timeline([*scope, "code"], like=visits, order=[LSN, SEQVAL])
        .annotate(visits, dst=first_after(when(col("leaves"), col("src"))))
        .filter("NOT leaves AND dst IS NOT NULL")
    )
    ends = find_roots(scratch.save(successors.select("src", "dst")), scratch)
    return (
        moves.select("*", move)
        .join(ends, "src", "left")
        .selectExpr(
            *quote_all(moves.columns),
            "coalesce(dst.new_code, new_code) AS final_code",
            "int(coalesce(steps, 0)) AS later_moves",
        )
    )

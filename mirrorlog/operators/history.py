"""Reconstruct a table's history, which a current-state replica does not retain."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from mirrorlog.functions.columns import quote, quote_all
from mirrorlog.functions.envelope import (
    COMMIT_DAY,
    COMMIT_TIME,
    LOG_ORDER,
    LSN,
    is_live,
    payload_columns,
)
from mirrorlog.functions.times import seconds_between
from mirrorlog.operators.commits import with_commit_time_skew_aware
from mirrorlog.operators.latest import latest_per_key
from mirrorlog.operators.timeline import Timeline, first_after, last_before, sum_before

IS_LATEST = "is_latest"


def extend_versions(
    latest_versions: DataFrame | None,
    changes: DataFrame,
    commits: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Build numbered SCD Type 2 versions from `changes`, each with its validity interval.

    `latest_versions` holds each key's latest stored version, open or closed, and must precede all `changes`.
    These versions are included in the result, closed if a change follows them. `is_latest` flags the rows to
    pass to the next call; all other rows are final.
    """
    payload = payload_columns(changes)
    entries = with_commit_time_skew_aware(changes, commits).selectExpr(
        *quote_all(payload),
        *LOG_ORDER,
        "CAST(NULL AS bigint) AS version_no",
        "CAST(NULL AS string) AS to_lsn",
        f"{COMMIT_TIME} AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
    )
    if latest_versions is not None:
        entries = entries.unionByName(latest_versions.drop(IS_LATEST))
    # A stored version adds its version number to the running count, which accounts for all earlier versions.
    version_increment = coalesce("version_no", is_live().cast("long"))
    timeline = Timeline(keys, like=changes)
    return (
        timeline.annotate(
            timeline.collapse(entries),
            __earlier=sum_before(version_increment),
            __next=first_after(struct(LSN, "valid_from")),
            __newer=first_after(when(is_live(), True)),
        )
        .filter(is_live())
        .selectExpr(
            *quote_all(payload),
            *LOG_ORDER,
            "coalesce(version_no, __earlier + 1) AS version_no",
            f"coalesce(to_lsn, __next.{LSN}) AS to_lsn",
            "valid_from",
            "if(to_lsn IS NULL, __next.valid_from, valid_to) AS valid_to",
            f"__newer IS NULL AS {IS_LATEST}",
        )
    )


def merge_late_changes(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge `incoming` changes, however late, into `stored` and set each `to_lsn` to the next change's LSN.

    Intervals can only shrink, so `stored` need not be complete. It only needs the changes for the incoming keys
    whose interval extends to the earliest incoming change.
    """
    combined = stored.unionByName(incoming, allowMissingColumns=True)
    timeline = Timeline(keys, like=combined)
    entries = timeline.annotate(
        timeline.collapse(combined, tie_breakers=["to_lsn"]),
        __next=first_after(col(LSN)),
    )
    return entries.select(
        *quote_all(incoming.columns), least("to_lsn", "__next").alias("to_lsn")
    )


def build_value_periods(
    changes: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each key's numbered periods during which `column` was unchanged. A delete ends a period."""
    timeline = Timeline(keys, like=changes)
    state = struct(is_live().alias("live"), col(quote(column)).alias("value"))
    entries = timeline.annotate(timeline.collapse(changes), __before=last_before(state))
    transitions = entries.filter(~state.eqNullSafe(col("__before")))
    return (
        timeline.annotate(
            transitions,
            __earlier=sum_before(is_live().cast("long")),
            to_lsn=first_after(col(LSN)),
        )
        .filter(is_live())
        .selectExpr(
            *quote_all(keys),
            "__earlier + 1 AS period_no",
            quote(column),
            f"{LSN} AS from_lsn",
            "to_lsn",
        )
    )


def find_matching_periods(
    changes: DataFrame, keys: Sequence[str], condition: Column, *aggregates: Column
) -> DataFrame:
    """Group each key's consecutive changes that satisfy `condition` into numbered periods (gaps and islands).

    `from_lsn` is the LSN of the period's first change, and `to_lsn` is the LSN of the change that ended it.
    """
    timeline = Timeline(keys, like=changes)
    is_match = col("__inside")
    flagged = timeline.annotate(
        timeline.collapse(changes).withColumn(
            "__inside", coalesce(condition, lit(False))
        ),
        __continues=last_before(is_match),
        __end=first_after(when(~is_match, col(LSN))),
    )
    period_start_flag = when(col("__continues"), 0).otherwise(1)
    return (
        timeline.annotate(
            flagged.filter(is_match), __earlier=sum_before(period_start_flag)
        )
        .groupBy(
            *quote_all(keys), (col("__earlier") + period_start_flag).alias("period_no")
        )
        .agg(
            F.min(LSN).alias("from_lsn"),
            F.min("__end").alias("to_lsn"),
            count("*").alias("change_count"),
            *aggregates,
        )
    )


def find_state_transitions(
    changes: DataFrame, commits: DataFrame, keys: Sequence[str], state: Column
) -> DataFrame:
    """Return each key's (`from_state`, `to_state`) transitions, with the `seconds` spent in `from_state`.

    Only the state at the end of each transaction is considered. `state` must not be null.
    """
    states = changes.select(*quote_all(keys), *LOG_ORDER, state.alias("state"))
    timeline = Timeline(keys, like=changes, order=[LSN])
    committed = timeline.collapse(with_commit_time_skew_aware(states, commits))
    state_changes = timeline.annotate(
        committed, __before=last_before(col("state"))
    ).filter("NOT state <=> __before")
    return (
        timeline.annotate(
            state_changes, __next=first_after(struct("state", COMMIT_TIME))
        )
        .filter("__next IS NOT NULL")
        .select(
            *quote_all(keys),
            col("state").alias("from_state"),
            col("__next.state").alias("to_state"),
            seconds_between(COMMIT_TIME, f"__next.{COMMIT_TIME}").alias("seconds"),
        )
    )


def build_audit_trail(
    changes: DataFrame,
    keys: Sequence[str],
    formatters: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per change and audited column whose value differs from the key's previous change.

    `formatters` maps each audited column to a function that formats it as text. Values are compared before
    formatting.
    """

    def build_column_diff(name: str, formatter: Callable[[str], Column]) -> Column:
        old_column = f"__before.{quote(name)}"
        new_column = quote(name)
        diff = struct(
            lit(name).alias("column_name"),
            formatter(old_column).cast("string").alias("old_value"),
            formatter(new_column).cast("string").alias("new_value"),
        )
        return when(expr(f"NOT {old_column} <=> {new_column}"), diff)

    diffs = array(
        *(build_column_diff(name, formatter) for name, formatter in formatters.items())
    )
    timeline = Timeline(keys, like=changes)
    return (
        timeline.annotate(
            timeline.collapse(changes),
            __before=last_before(struct(*quote_all(formatters))),
        )
        .filter(is_live() & isnotnull("__before"))
        .withColumn("__difference", explode(diffs))
        .filter("__difference IS NOT NULL")
        .select(*quote_all(keys), *LOG_ORDER, "__difference.*")
    )


def build_daily_snapshots(
    changes: DataFrame,
    commits: DataFrame,
    keys: Sequence[str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Build an end-of-day snapshot for each `closing_day`, with each row's last change date in `changed_on`.

    Commit times are not necessarily monotonic in log position, so each snapshot uses a key's last change in log
    order among those committed by that day.
    """
    dated_changes = (
        with_commit_time_skew_aware(changes, commits, "inner")
        .filter(col(COMMIT_DAY) <= last_day)
        .withColumn("__from", greatest(COMMIT_DAY, lit(first_day)))
    )
    # This leaves at most one row per key and day, so the window partitions below stay small even for hot keys.
    latest_per_day = latest_per_key(dated_changes, [*keys, "__from"])
    key_window = Window.partitionBy(*quote_all(keys)).orderBy("__from")
    log_position = struct(*LOG_ORDER)
    valid_until = coalesce(date_sub(lead("__from").over(key_window), 1), lit(last_day))
    return (
        latest_per_day.withColumn(
            "__takes_effect", log_position == F.max(log_position).over(key_window)
        )
        .filter("__takes_effect")
        .withColumn("__until", valid_until)
        .filter(is_live())
        .select(
            explode(sequence("__from", "__until")).alias("closing_day"),
            *quote_all(payload_columns(changes)),
            col(COMMIT_DAY).alias("changed_on"),
        )
    )

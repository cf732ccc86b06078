import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import UnsupportedOperationException
from pyspark.sql.functions import lit

from mirrorlog.errors import SchemaMismatchError
from mirrorlog.operators.diff import diff_feed
from mirrorlog.operators.feeds import compact_feed
from mirrorlog.operators.latest import get_current_rows, latest_per_text_key
from mirrorlog.operators.merge import conform_batch, merge_changes, merge_newer
from mirrorlog.sinks.catalog import merge_into_table
from tests.building import feed, replay_changes
from tests.comparing import assert_rows

# Each case holds the existing target value (if any), changes as (lsn, seqval, operation, value) and expected values.
TRUTH_TABLE = {
    "untouched": (["a"], [], ["a"]),
    "update": (["a"], [(10, 1, 4, "b")], ["b"]),
    "delete": (["a"], [(10, 1, 1, "a")], []),
    "insert": ([], [(10, 1, 2, "b")], ["b"]),
    "delete of an unknown key": ([], [(10, 1, 1, "b")], []),
    "update of an unknown key": ([], [(10, 1, 4, "b")], ["b"]),
    "insert of a known key": (["a"], [(10, 1, 2, "b")], ["b"]),
    "insert, then delete": ([], [(10, 1, 2, "b"), (11, 1, 1, "b")], []),
    "delete, then insert": (["a"], [(10, 1, 1, "a"), (11, 1, 2, "c")], ["c"]),
    "seqval breaks the tie": (["a"], [(10, 2, 4, "c"), (10, 1, 4, "b")], ["c"]),
    "LSN outranks seqval": (["a"], [(255, 9, 4, "b"), (256, 1, 4, "c")], ["c"]),
    "update to null": (["a"], [(10, 1, 4, None)], [None]),
    "a stale batch wins": (["a"], [(3, 1, 4, "b")], ["b"]),
    "after-image beats before-image": (
        ["a"],
        [(10, 1, 3, "a"), (10, 1, 4, "b")],
        ["b"],
    ),
    "no operation": (["a"], [(9, 1, 1, "a"), (10, 1, None, "b")], ["a"]),
    None: (["a"], [(10, 1, 4, "b"), (11, 1, 4, "c")], ["a", "c"]),
}

change_logs = st.lists(
    st.tuples(
        st.integers(254, 258),
        st.integers(1, 3),
        st.integers(1, 4),
        st.integers(0, 4),
        st.sampled_from("abc"),
    ),
    min_size=4,
    max_size=25,
    unique_by=lambda change: change[:3],
)
hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def test_merge_changes_matches_truth_table(either):
    payload_schema = "id string, v string"
    target_rows = [
        (5, 1, 2, case, value)
        for case, (values, _, _) in TRUTH_TABLE.items()
        for value in values
    ]
    batch_rows = [
        (*change[:3], case, change[3])
        for case, (_, changes, _) in TRUTH_TABLE.items()
        for change in changes
    ]
    merged_df = merge_changes(
        feed(either, target_rows, payload_schema),
        feed(either, batch_rows, payload_schema),
        "ID",
    )
    expected = [
        (case, value)
        for case, (_, _, values) in TRUTH_TABLE.items()
        for value in values
    ]
    assert_rows(merged_df.select("id", "v"), expected)


def test_composite_keys_match_per_column_and_allow_special_names(spark):
    payload_schema = "`area.id` string, `order` int, rn string"
    target_df = feed(
        spark, [(1, 1, 2, "1", 23, "old"), (1, 2, 2, "12", 3, "old")], payload_schema
    )
    merged_df = merge_changes(
        target_df,
        feed(spark, [(2, 1, 4, "12", 3, "new")], payload_schema),
        ["AREA.ID", "Order"],
    )
    assert_rows(
        merged_df.select("`area.id`", "order", "rn"),
        [("1", 23, "old"), ("12", 3, "new")],
    )
    assert latest_per_text_key(target_df, {"area.id": "a", "order": "b"}).count() == 2


def test_columns_missing_from_batch_keep_target_values(spark):
    batch_df = feed(spark, [(2, 1, 1, 1), (2, 2, 2, 1), (2, 3, 2, 2)], "id bigint")
    merged_df = merge_changes(feed(spark, [(1, 1, 2, 1, "kept")]), batch_df, "id")
    assert_rows(merged_df.select("id", "v"), [(1, "kept"), (2, None)])


def test_conform_batch_normalizes_column_case_and_drops_end_lsn_missing_from_target(
    spark,
):
    target_df = feed(spark, [])
    batch_df = feed(spark, [], "ID bigint, V string").withColumn("cdc_end_lsn", lit(""))
    assert conform_batch(batch_df, target_df.schema).columns == target_df.columns


@pytest.mark.parametrize(
    "payload", ["id bigint, v string, extra int", "id bigint, v double"]
)
def test_conform_batch_rejects_unknown_columns_and_type_mismatches(spark, payload):
    with pytest.raises(SchemaMismatchError):
        conform_batch(feed(spark, [], payload), feed(spark, []).schema)


def test_merge_into_table_resolves_but_fails_on_unsupported_format(spark):
    feed(spark, [(1, 1, 2, 1, "a")]).write.saveAsTable("plain_parquet")
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        merge_into_table(feed(spark, [(2, 1, 1, 1, "a")]), "plain_parquet", "ID")


def test_merge_newer_skips_stale_changes_when_target_is_much_larger_than_batch(spark):
    keys = [None, *range(400)]
    batch_df = feed(
        spark,
        [
            (1, 1, 4, 0, "stale"),
            (9, 1, 4, 1, "new"),
            (9, 2, 4, None, "new"),
            (5, 1, 2, 2, "again"),
        ],
    )
    merged_df = merge_newer(
        feed(spark, [(5, 1, 2, key, "old") for key in keys]), batch_df, ["id"]
    )
    assert_rows(
        merged_df.select("id", "v"),
        [(key, "new" if key in (1, None) else "old") for key in keys],
    )


@hypothesis_settings
@given(log=change_logs, cut=st.integers(0, 25))
def test_merge_changes_matches_replay_for_ordered_and_repeated_batches(spark, log, cut):
    first_batch = sorted(log)[:cut]
    second_batch = sorted(log)[cut:]
    target_df = feed(spark, [])
    for batch in (first_batch[::-1], second_batch, second_batch * 2):
        target_df = merge_changes(target_df, feed(spark, batch), "id")
    assert_rows(target_df.select("id", "v"), replay_changes(log))


@hypothesis_settings
@given(log=change_logs, cut=st.integers(0, 25))
def test_merge_newer_matches_replay_for_out_of_order_batches(spark, log, cut):
    target_df = feed(spark, [])
    for batch in (log[:cut], log[cut:], log[:cut]):
        target_df = merge_newer(target_df, feed(spark, batch), ["id"])
    assert_rows(
        target_df.filter("cdc_operation != 1").select("id", "v"), replay_changes(log)
    )


@hypothesis_settings
@given(log=change_logs)
def test_compact_feed_and_diff_feed_both_rebuild_table(spark, log):
    older_df = feed(spark, [change for change in log if change[0] <= 256])
    recent_df = feed(spark, [change for change in log if change[0] > 256])
    current_df = get_current_rows(compact_feed(older_df, recent_df, ["id"]), ["id"])
    assert_rows(current_df.select("id", "v"), replay_changes(log))

    snapshot_rows = [
        (0, 0, 2, *row)
        for row in replay_changes(change for change in log if change[0] <= 256)
    ]
    diff_rows = [
        (1, 0, row.cdc_operation, row.id, row.v)
        for row in diff_feed(feed(spark, snapshot_rows), current_df, ["id"]).collect()
    ]
    assert sorted(replay_changes(snapshot_rows + diff_rows)) == sorted(
        replay_changes(log)
    )

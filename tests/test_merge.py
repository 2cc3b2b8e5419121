"""Tests that keyed merges match the equivalent dictionary updates and are idempotent."""

from hypothesis import given, settings
from hypothesis import strategies as st

from fiberbooks.operators import merge
from fiberbooks.operators.preview import (
    PendingRows,
    get_changed_rows,
    build_count_table,
)
from tests.builders import to_multiset, make_df

SCHEMA = "key int, a int, b int"
values = st.none() | st.integers(0, 2)
keyed_rows_strategy = st.dictionaries(st.integers(0, 5), st.tuples(values, values))
unkeyed_rows_strategy = st.lists(st.tuples(values, values, values), max_size=8)
fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def rows(values_by_key: dict) -> list[tuple]:
    return [(key, *value) for key, value in values_by_key.items()]


def assert_idempotent(transform, target: list[tuple], expected: list[tuple]) -> None:
    assert to_multiset(transform(make_df(SCHEMA, *target))) == to_multiset(expected)
    assert to_multiset(transform(make_df(SCHEMA, *expected))) == to_multiset(expected)


@fast_settings
@given(keyed_rows_strategy, keyed_rows_strategy)
def test_insert_missing_preserves_existing_rows(target, source):
    source_df = make_df(SCHEMA, *rows(source))
    assert_idempotent(
        lambda df: merge.insert_missing(df, source_df, ["key"]),
        rows(target),
        rows(source | target),
    )


@fast_settings
@given(keyed_rows_strategy, keyed_rows_strategy)
def test_upsert_overwrites_existing_rows(target, source):
    source_df = make_df(SCHEMA, *rows(source))
    assert_idempotent(
        lambda df: merge.upsert(df, source_df, ["key"]),
        rows(target),
        rows(target | source),
    )


@fast_settings
@given(keyed_rows_strategy, keyed_rows_strategy)
def test_upsert_columns_preserves_unlisted_columns_of_existing_rows(target, source):
    source_df = make_df(SCHEMA, *rows(source))
    expected = target | {
        key: (a, target[key][1] if key in target else b)
        for key, (a, b) in source.items()
    }
    assert_idempotent(
        lambda df: merge.upsert_columns(df, source_df, ["key"], ["a"]),
        rows(target),
        rows(expected),
    )


@fast_settings
@given(
    unkeyed_rows_strategy,
    keyed_rows_strategy,
    st.dictionaries(st.integers(0, 5), values),
)
def test_update_by_key_applies_updates_in_order_to_all_matching_rows(
    target, first_updates, second_updates
):
    update_dfs = make_df(SCHEMA, *rows(first_updates)), make_df(
        "key int, a int", *second_updates.items()
    )
    after_first_update = [(key, *first_updates.get(key, rest)) for key, *rest in target]
    expected = [
        (key, second_updates.get(key, a), b) for key, a, b in after_first_update
    ]
    assert_idempotent(
        lambda df: merge.update_by_key(df, ["key"], *update_dfs), target, expected
    )


def test_update_by_key_overwrites_value_with_null():
    updated = merge.update_by_key(
        make_df(SCHEMA, (1, 5, 5), (2, 5, 5)),
        ["key"],
        make_df("key int, a int", (1, None)),
    )
    assert to_multiset(updated) == to_multiset([(1, None, 5), (2, 5, 5)])


def test_replace_slice_preserves_duplicates_and_null_keys():
    target = [(1, 0, 0), (2, 0, 0), (2, 0, 0), (None, 0, 0)]
    source = [(1, 9, 9), (1, 9, 9)]
    assert_idempotent(
        lambda df: merge.replace_slice(df, make_df(SCHEMA, *source), {"key": 1}),
        target,
        target[1:] + source,
    )


def test_deduplicate_by_order_ranks_nulls_lowest_and_breaks_ties_on_remaining_columns():
    candidates = make_df(SCHEMA, (1, 9, None), (1, 1, 2), (1, 3, 2), (None, None, None))
    assert to_multiset(
        merge.deduplicate_by_order(candidates, ["key"], ["b"])
    ) == to_multiset([(1, 3, 2), (None, None, None)])
    assert to_multiset(
        merge.deduplicate_by_order(candidates, ["key"], ["b"], smallest=True)
    ) == to_multiset([(1, 9, None), (None, None, None)])


def test_get_changed_rows_uses_null_safe_equality():
    target = make_df(
        SCHEMA, (1, None, 0), (2, None, 0), (2, None, 0), (3, 1, 0), (4, 1, 0)
    )
    updates = make_df("key int, a int", (1, None), (2, 1), (3, None))
    assert to_multiset(
        get_changed_rows(target, updates, ["key"]), "key"
    ) == to_multiset([2, 2, 3])


def test_build_count_table_returns_zero_for_empty_and_missing_cells():
    cells = {
        ("x",): {"left": make_df(SCHEMA, (1, 1, 1)), "right": make_df(SCHEMA)},
        ("y",): {"left": make_df(SCHEMA)},
    }
    assert to_multiset(build_count_table(cells, ["step"])) == to_multiset(
        [("x", 1, 0), ("y", 0, 0)]
    )


def test_pending_rows_are_sorted_by_key():
    pending = PendingRows(make_df(SCHEMA, (3, 2, 0), (2, 1, 0), (1, 2, 0)), ["a"])
    assert [row.key for row in pending.ordered().collect()] == [2, 1, 3]

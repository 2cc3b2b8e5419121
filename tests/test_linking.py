"""Tests comparing chain resolution, connected components and fuzzy joins with brute-force results."""

import itertools
import random

from fiberbooks.operators.graphs import connected_components, resolve_chain_roots
from fiberbooks.operators.spelling import join_within_one_edit
from tests.builders import to_multiset, make_df, to_dict


def walk_to_root(parents: dict, node: int) -> tuple:
    for steps in range(len(parents) + 1):
        if parents.get(node) is None:
            return node, steps
        node = parents[node]
    return None, None


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_resolve_chain_roots_handles_deep_chains_missing_parents_and_cycles():
    deep_chain = {0: None, **{n: n - 1 for n in range(1, 300)}}
    cycle = {1000 + n: 1000 + (n + 1) % 16 for n in range(16)}
    parents = {
        **deep_chain,
        **cycle,
        2000: 1003,
        2001: 2000,
        3000: 3000,
        4000: 9999,
        4001: 4000,
    }
    resolved = resolve_chain_roots(
        make_df("id bigint, parent bigint", *parents.items())
    )
    assert to_dict(resolved, "id", "end", "steps") == {
        node: walk_to_root(parents, node) for node in parents
    }


def test_connected_components_handles_path_star_and_random_graphs(no_broadcast):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, 1001 + n) for n in range(1500)]
        + [(7, 7), (8, 7), (9000, 9000)]
    )
    edges += [
        (5000 + rng.randrange(200), 5000 + rng.randrange(200)) for _ in range(120)
    ]
    expected: dict[int, set] = {}
    for a, b in edges:
        if a != b:
            merged_component = expected.setdefault(a, {a})
            for node in list(expected.get(b, {b})):
                merged_component.add(node)
                expected[node] = merged_component
    actual: dict[int, set] = {}
    for node, component in to_dict(
        connected_components(make_df("a int, b int", *edges)), "node", "component"
    ).items():
        actual.setdefault(component, set()).add(node)
    assert {
        node: members for members in actual.values() for node in members
    } == expected


def test_connected_components_ignores_self_loops():
    assert connected_components(make_df("a int, b int", (1, 1))).isEmpty()


def test_join_within_one_edit_matches_brute_force():
    words = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in itertools.product("añ😀", repeat=size)
    ]
    input_dfs = [
        make_df(f"{name} string", *((word,) for word in words))
        for name in ("typed", "meant")
    ]
    expected = [
        (a, b, distance)
        for a, b in itertools.product(words, words)
        if (distance := edit_distance(a, b)) <= 1
    ]
    assert to_multiset(
        join_within_one_edit(input_dfs[0], "typed", input_dfs[1], "meant")
    ) == to_multiset(expected)


def test_join_within_one_edit_counts_edits_at_end_of_long_string():
    prefix = "ab" * 400
    candidates = make_df("meant string", (prefix + "x",), (prefix + "yy",))
    assert to_multiset(
        join_within_one_edit(
            make_df("typed string", (prefix,)), "typed", candidates, "meant"
        ),
        "meant",
    ) == to_multiset([prefix + "x"])

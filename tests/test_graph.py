import random
from collections import defaultdict

import pytest

from loanloom.operators import graph, sizing
from loanloom.operators.graph import group_accounts, find_nearest_sources
from loanloom.sources.tables import create_small_df
from tests.comparing import assert_rows_equal

PAIR_SCHEMA = "person_key bigint, account_key bigint"


def make_loan_chain(length, seed):
    """Build a chain of shared loans with branches, parallel edges, cycles and shuffled keys."""
    rng = random.Random(seed)
    pairs = {(n, account) for n in range(length) for account in (n, n + 1)}
    for n in rng.sample(range(length - 3), length // 4):
        pairs |= {
            (n, 2 * length + n),
            (length + n, n),
            (length + n, n + rng.randint(1, 3)),
        }
    pairs |= {(3 * length, 3 * length), (3 * length + 1, 3 * length)}
    keys = rng.sample(range(-length, 9 * length), 4 * length)
    return [(keys[person], keys[account]) for person, account in pairs], keys


def search(pairs, sources):
    """Map each reachable account to (hops, nearest source) using breadth-first search."""
    accounts_by_person = defaultdict(set)
    holders_by_account = defaultdict(set)
    for person, account in pairs:
        accounts_by_person[person].add(account)
        holders_by_account[account].add(person)
    visited = {source: (0, source) for source in sources}
    queue = sorted(sources)
    for account in queue:
        neighbours = {
            other
            for person in holders_by_account[account]
            for other in accounts_by_person[person]
        }
        for other in neighbours - visited.keys():
            visited[other] = (visited[account][0] + 1, visited[account][1])
            queue.append(other)
    return visited


def test_long_chain_forms_single_connected_component(spark):
    pairs, keys = make_loan_chain(400, seed=1)
    expected = []
    for source in (keys[0], keys[1200]):
        component = search(pairs, [source])
        persons = {person for person, account in pairs if account in component}
        expected += [
            (account, min(component), len(component), len(persons))
            for account in component
        ]
    assert_rows_equal(
        group_accounts(create_small_df(spark, pairs, PAIR_SCHEMA)), expected
    )


@pytest.mark.parametrize("length, task_rows", [(600, 10_000), (24, 20)])
def test_nearest_source_distances_match_bfs(spark, monkeypatch, length, task_rows):
    monkeypatch.setattr(graph, "LONG_SEARCH", 2)
    monkeypatch.setattr(sizing, "rows_per_task", lambda spark: task_rows)
    pairs, keys = make_loan_chain(length, seed=2)
    sources = [keys[0], keys[length // 3 * 2]]
    actual_df = find_nearest_sources(
        create_small_df(spark, pairs, PAIR_SCHEMA),
        create_small_df(spark, zip(sources), "account_key bigint"),
    )
    expected = [
        (account, *nearest) for account, nearest in search(pairs, sources).items()
    ]
    assert_rows_equal(
        actual_df.select("account_key", "hops", "nearest_account_key"), expected
    )

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm.blocks import COUNTS_SCHEMA, DistributedCounter
from riskweave.llm.routes import MultiHopRouter
from riskweave.runtime import ship_package


@given(st.integers(1, 70), st.integers(2, 9))
@settings(deadline=None)
def test_routes_reach_every_destination_within_fan_out_limit(n_nodes, fan_out):
    router = MultiHopRouter(n_nodes, fan_out)
    all_destinations = np.arange(n_nodes)
    pending_by_node = {node: all_destinations for node in range(n_nodes)}
    for hop in range(1, router.hops + 1):
        incoming = defaultdict(list)
        for node, destinations in pending_by_node.items():
            next_nodes = router.stops(node, hop, destinations)
            assert len(set(next_nodes)) <= fan_out and (np.diff(next_nodes) >= 0).all()
            for next_node in set(next_nodes.tolist()):
                incoming[next_node].append(destinations[next_nodes == next_node])
        assert max(map(len, incoming.values())) <= fan_out
        pending_by_node = {
            next_node: np.unique(np.concatenate(batches))
            for next_node, batches in incoming.items()
        }
    assert sorted(pending_by_node) == list(range(n_nodes))
    assert all(
        destinations.tolist() == [node]
        for node, destinations in pending_by_node.items()
    )


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        MultiHopRouter(5, 1)


@pytest.mark.parametrize(
    ("routes", "key_bytes", "hops"),
    [
        (MultiHopRouter(11), 4, 1),
        (MultiHopRouter(11, 3), 4, 3),
        (MultiHopRouter(25_000_000), 5, 2),
    ],
)
def test_every_block_receives_global_counts_for_its_keys(
    spark, routes, key_bytes, hops
):
    ship_package(spark)
    counter = DistributedCounter(routes, key_bytes)
    rng = np.random.default_rng(3)
    hashes = rng.integers(2**64, size=40, dtype=np.uint64)
    keys_by_block = {}
    count_tables = []
    expected = Counter()
    for block in rng.choice(routes.nodes, 9, replace=False).tolist():
        keys, _ = counter.keys(np.append(rng.choice(hashes, 15), hashes[0]))
        counts = rng.integers(1, 400, len(keys))
        count_tables.append(counter.counts(pa.table({"block": [block]}), keys, counts))
        keys_by_block[block] = keys.tolist()
        expected.update(dict(zip(keys_by_block[block], counts.tolist())))

    totals_table = counter.summed(
        spark.createDataFrame(pa.concat_tables(count_tables), COUNTS_SCHEMA)
    ).toArrow()
    assert routes.hops == hops
    for block, keys in keys_by_block.items():
        totals = counter.totals(
            totals_table.filter(totals_table["block"].to_numpy() == block)
        )
        assert totals.tolist() == [expected[key] for key in keys]

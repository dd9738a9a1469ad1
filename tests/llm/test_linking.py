import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from ledgerwatch.llm import linking
from tests.llm.corpus import FORCE_SHUFFLE_CONF, create_df_with_extra_columns
from tests.support import configured


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once(spark):
    rows = [(1, n, n % 3 == 0) for n in range(300)] + [
        (2, 1000, True),
        (3, 1001, False),
        (3, 1002, False),
    ]
    members_df = create_df_with_extra_columns(
        spark, rows, bucket=pa.int64(), item=pa.int64(), is_probe=pa.bool_()
    )
    tiles = linking.tile_buckets(members_df, 10).collect()
    pair_counts = Counter(
        pair for tile in tiles for pair in product(tile.probes, tile.others)
    )
    assert pair_counts == Counter(product(range(0, 300, 3), range(300)))
    assert max(len(side) for tile in tiles for side in tile) < 30
    assert linking.tile_buckets(members_df, 50, weight=5).count() == len(tiles)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(-150, 150), 300)
    rows = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
    ]
    with configured(spark, FORCE_SHUFFLE_CONF):
        edges_df = create_df_with_extra_columns(
            spark, rows, node=pa.int64(), parent=pa.int64()
        ).select("node", "parent")
        roots = dict(linking.find_connected_components(edges_df).collect())
    assert roots == dict.fromkeys(chain, -150) | dict.fromkeys(
        [5000, *range(1000, 1400)], 1000
    )


def test_reduce_edges_preserves_connectivity_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(linking, "_LINKS_IN_MEMORY", 1)
    batches = linking.reduce_edges(
        [(np.array([9]), np.array([2])), (np.array([9]), np.array([1]))]
    )
    assert {"node": 2, "parent": 1} in [
        edge for batch in batches for edge in batch.to_pylist()
    ]

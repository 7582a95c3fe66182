"""Tests for key lookups against a table that is too large to broadcast."""

import numpy as np
import pytest

from daybrief.llm import lookup
from daybrief.llm.lookup import HashTable, Lookup, map_with_lookups
from tests.support import collect_sorted_rows

NUM_ROWS = 400
# Each row looks up three key families (four keys with the same high bits): its own,
# one shared by all rows, and one missing from the table.
SHARED, ABSENT = NUM_ROWS, NUM_ROWS + 1


@pytest.fixture(scope="module")
def large(spark) -> Lookup:
    def get_lookup_keys(batch):
        ids = batch["id"].to_numpy()
        return 4 * np.concatenate([ids, np.repeat([SHARED, ABSENT], len(ids))])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookup, "MAX_BROADCAST_ENTRIES", 0)
        entries_df = spark.range(4 * (SHARED + 1)).selectExpr(
            "id AS key", "10 * id AS value"
        )
        return Lookup(HashTable(entries_df, low_bits=2), get_lookup_keys)


@pytest.mark.parametrize("head_entries", [0, 7, 10**6])
def test_key_families_and_values_are_independent_of_broadcast_size(
    spark, large, monkeypatch, head_entries
):
    monkeypatch.setattr(lookup, "HEAD_ENTRIES", head_entries)
    monkeypatch.setattr(lookup, "BLOCK_BYTES", 20)

    def look_up_batch(batch, entries):
        ids = batch["id"].to_numpy()
        key_counts = sum(
            entries.families(family_ids)[1]
            for family_ids in np.broadcast_arrays(ids, SHARED, ABSENT)
        )
        return {"id": ids, "value": entries.get(4 * ids + 3, -1), "keys": key_counts}

    schema = "id long, value long, keys long"
    result_df = map_with_lookups(
        spark.range(NUM_ROWS), [large], look_up_batch, schema, 64, "1"
    )
    assert collect_sorted_rows(result_df) == [
        (row_id, 40 * row_id + 30, 8) for row_id in range(NUM_ROWS)
    ]


def test_hot_keys_are_broadcast_and_excluded_from_join(spark, large, monkeypatch):
    monkeypatch.setattr(lookup, "HEAD_ENTRIES", 7)
    blocks_df = spark.range(NUM_ROWS).selectExpr("id", "id % 50 AS block")
    hot_entries = lookup._broadcast_hot_entries(
        blocks_df.filter("block < 2"), large, 64
    )
    assert hot_entries.value.families.tolist() == [SHARED, ABSENT]
    joined_keys = collect_sorted_rows(
        lookup._fetch_cold_entries(blocks_df, 0, large, hot_entries, 64).select("key")
    )
    assert joined_keys == [(key,) for key in range(4 * NUM_ROWS)]

"""Check that all low-shuffle strategies for filtering a wide table by key return the same rows."""

import pytest
from newsweir.operators.lookups import BROADCAST_BYTES_SETTING, build_key_filter
from newsweir.operators.terms import StopList
from tests.support import table, collect_tuples


@pytest.fixture(autouse=True)
def ten_keys_fit_a_broadcast(setting):
    setting(BROADCAST_BYTES_SETTING, "160")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("wanted", [0, 3, 20, 38, 45])
def test_key_filter_keeps_duplicates_and_drops_nulls_for_any_key_count(wanted):
    df = table("n int", zip([*range(40), *range(40), None]))
    key_filter = build_key_filter(df, table("n int", zip([*range(wanted), None])), "n")
    assert collect_tuples(key_filter(df)) == sorted(zip([*range(min(wanted, 40))] * 2))

"""Test that jobs expressible in SQL match their reference queries, with and without hot-key splitting."""

import pytest

from saletide.cli import get_jobs
from saletide.plans.sql import list_statement_names
from tests import market
from tests.compare import assert_tables_equal, run_reference_query

JOBS_WITH_REFERENCE_SQL = [
    name for name in list_statement_names() if name in get_jobs()
]


def assert_matches_reference(spark, data_dir: str, job_name: str) -> None:
    result = get_jobs()[job_name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_tables_equal(result, run_reference_query(data_dir, job_name))


@pytest.mark.parametrize("name", ["cross_shop_members", "weekly_game_panel"])
def test_panels_use_fallback_for_sparse_data_without_primary_shop(
    spark, tmp_path, name
):
    changes = [
        row
        for app_id, shop_id in (("1", "7"), ("2", "7"), ("2", "8"))
        for row in market.make_regular_sales(
            app_id,
            range(2025, 2026),
            int(shop_id),
            shop_id=shop_id,
            shop_name="Keyring",
        )
    ]
    assert_matches_reference(spark, market.write_market_data(tmp_path, changes), name)

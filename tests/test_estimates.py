import pytest

from saletide.plans import profiling
from tests.compare import run_reference_query


def test_approx_cardinalities_are_within_tolerance(spark, rough_dir):
    rows = run_reference_query(rough_dir, "finite_history").to_pandas()
    profile = profiling.approx_column_cardinality(spark, rough_dir).collect()
    assert len(profile) == 9
    for name, null_count, estimate in profile:
        assert null_count == rows[name].isna().sum()
        assert estimate == pytest.approx(rows[name].nunique(), rel=0.03)


def test_approx_shop_quantiles_are_within_rank_tolerance(spark, rough_dir):
    shop_groups = (
        run_reference_query(rough_dir, "series_records").to_pandas().groupby("shop_id")
    )
    profile = profiling.approx_shop_price_profile(spark, rough_dir).collect()
    assert len(profile) == shop_groups.ngroups
    for shop in profile:
        rows = shop_groups.get_group(shop.shop_id)
        prices = rows.price.dropna()
        assert (shop.n_records, shop.n_prices, shop.approx_games) == (
            len(rows),
            len(prices),
            rows.app_id.nunique(),
        )
        for percentile in (25, 50, 75, 99):
            estimate = shop[f"price_q{percentile}"]
            assert (prices <= estimate).sum() >= (percentile - 1) / 100 * len(
                prices
            ) - 1
            assert (prices < estimate).sum() <= (percentile + 1) / 100 * len(prices) + 1

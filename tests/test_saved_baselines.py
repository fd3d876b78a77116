from saletide.learning.spec import QUICK
from saletide.plans import families
from saletide.plans.job import Job
from tests.compare import assert_tables_equal


def test_saved_baseline_models_forecast_without_materializing_features(
    spark, sample_dir, monkeypatch
):
    trained = families.BaselineFamily(Job(spark, sample_dir), QUICK)
    expected = trained.sales(3).toArrow()
    monkeypatch.delattr(families, "materialize")
    loaded = families.BaselineFamily(
        trained.job, QUICK, trained.job.output(trained.folder)
    )
    assert expected.num_rows > 0
    assert_tables_equal(loaded.sales(3).toArrow(), expected)

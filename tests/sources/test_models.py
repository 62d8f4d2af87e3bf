from flowline.operators.regression import LinearModel
from flowline.sources.models import ModelStore
from tests.support import assert_rows_equal, create_df


def test_model_store_loads_latest_model_and_retains_metrics_history(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    assert store.load() is None
    for mse in (9.0, 4.0):
        model = LinearModel(mse / 7, {"b": 0.1, "a": 2.0}, examples=7)
        store.save(model)
        store.record(create_df(spark, "mse double", [(mse,)]))
    assert ModelStore(spark, str(tmp_path)).load() == model
    assert_rows_equal(store.metrics(), [(9.0, 1), (4.0, 2)])

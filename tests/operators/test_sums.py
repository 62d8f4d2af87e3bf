import itertools
import math

import pytest
from pyspark.sql.functions import col

from flowline.operators.sums import stable_sums
from tests.support import create_df


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([1e16, 0.1, -1e16, 0.2], 0.3),
        ([1e300, 0.1, -1e300, 0.2], 0.3),
        ([1e20, 7000.0, 7000.0, 7000.0], 1e20 + 21_000),
        ([1e300, 1.0], 1e300),
        ([9e19, 9e19], 18e19),
        ([math.inf, 1.0, None], math.inf),
        ([None], 0.0),
    ],
)
def test_stable_sums_are_independent_of_row_order(spark, values, total):
    permutations = enumerate(itertools.permutations(values))
    df = create_df(
        spark, "key int, x double", [(n, x) for n, perm in permutations for x in perm]
    )
    sums_df = stable_sums(df, ["key"], col("x")).drop("key")
    assert set(sums_df.collect()) == {(total, len(values))}

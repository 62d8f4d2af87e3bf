from datetime import datetime

import pytest
from pyspark.sql.functions import col

from flowline.functions.parsing import (
    parse_id,
    parse_integer,
    parse_local_time,
    parse_number,
)
from flowline.session import settings
from tests.support import create_df

CASES = {
    parse_id: {
        " 7 ": 7,
        "7.0": 7,
        "-1.9": -1,
        ".5": 0,
        "-.5": 0,
        "3.": 3,
        "+0000000000000000000000012": 12,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "1e2", "x", ".", "+", "", "7\n", "\t7", "٧", None]
        ),
    },
    parse_integer: {"-7": -7, " +7 ": 7, "7.": None, "7L": None},
    parse_number: {
        "3.": 3.0,
        ".5": 0.5,
        " -1.5E+2 ": -150.0,
        "1e-999": 0.0,
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "e2", "1e", ""]
        ),
    },
    parse_local_time: {
        " 2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-02-29 00:00:00": None,
        "2025-06-30 24:00:00": None,
        "2025-06-30 23:59:60": None,
        "2025-06-30T00:00:00": None,
        "2025-6-30 00:00:00": None,
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("parse", CASES)
def test_parses_valid_input_and_returns_null_otherwise(spark, parse, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_df(spark, "text string", zip(CASES[parse]))
        assert dict(df.select("text", parse(col("text"))).collect()) == CASES[parse]

"""Point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, try_add, when

from flowline.functions.numbers import int_div
from flowline.operators.sequences import Sequences
from flowline.operators.unions import union_all


def asof_join(
    events: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    event_time: Column,
    fact_time: Column,
    max_age: int,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the latest fact with the same `keys`, looking back at most `max_age`.

    The fact is added as the struct `match`, which is null if none qualifies. Times are integers,
    and ties go to the fact with the greatest values in `ties`. Both sides are unioned and the
    latest fact is forward-filled, so no candidate pairs are generated, however dense the data is.

    Each window partition covers one time bucket of width `max_age`, plus the facts of the previous
    bucket. This also mitigates skew by spreading a hot key across many tasks.
    """
    time = col("_time")
    bucket = int_div(time, max(max_age, 1))
    values = struct(*(column for column in facts.columns if column not in keys)).alias(
        "_values"
    )
    bucketed_facts = facts.withColumn("_time", fact_time).select(
        *keys,
        explode(array(bucket, try_add(bucket, lit(1)))).alias("_period"),
        time,
        lit(False).alias("_is_event"),
        struct(time, *ties, values).alias("_offer"),
    )
    bucketed_events = events.withColumn("_time", event_time).withColumns(
        {"_period": bucket, "_is_event": lit(True)}
    )
    timelines = Sequences.of(
        union_all([bucketed_events, bucketed_facts]),
        [*keys, "_period"],
        ["_time", "_is_event"],
    )
    filled_events = (
        timelines.running_max(_newest=col("_offer")).rows().where("_is_event")
    )
    match = when(time - col("_newest._time") <= max_age, col("_newest._values"))
    return filled_events.select(*events.columns, match.alias("match"))

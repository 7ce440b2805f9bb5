"""Test that chained series operations match a sequential reference for any slicing and share one shuffle."""

import random
from datetime import timedelta
from itertools import groupby

from pyspark.sql import functions as F

from sensorlake.operators.ordered import SlicedSeries
from tests.builders import time_at
from tests.comparison import assert_rows

GAP = timedelta(hours=2)
SCHEMA = "key string, fecha timestamp_ntz, id long, valor double"


def generate_series(key, num_rows):
    """Yield short runs with nulls, tied timestamps and gaps at or above ``GAP``, plus one run of half the rows."""
    rng, hours, value = random.Random(key), 0, 1.0
    for row_id in range(num_rows):
        if num_rows // 4 < row_id < 3 * num_rows // 4:
            hours, value = hours + rng.choice([0, 1, 2]), 7.0
        else:
            hours = hours + rng.choice([0, 1, 1, 2, 3])
            value = rng.choice([value, value, 1.0, 2.0, None])
        yield key, time_at(hours=hours), row_id, value


def reference_ties_and_runs(series):
    """Yield each row, a flag for a timestamp tie with the next row, and its run among rows with the same flag."""
    rows = [
        (*row, row[1] == next_row[1])
        for row, next_row in zip(series, [*series[1:], (None, None)])
    ]
    for _, group in groupby(sorted(rows, key=lambda row: row[4]), lambda row: row[4]):
        runs = []
        for row in group:
            if not (
                runs
                and row[3] is not None
                and row[3] == runs[-1][-1][3]
                and row[1] - runs[-1][-1][1] <= GAP
            ):
                runs.append([])
            runs[-1].append(row)
        yield from (
            (*row, len(run), run[0][1], run[-1][1]) for run in runs for row in run
        )


def compute_ties_and_runs(df):
    series = SlicedSeries.of(df, ["key"], ["fecha", "id"]).with_adjacent(F.col("fecha"))
    series = series.with_columns(
        tied=F.col("next").eqNullSafe(F.col("fecha"))
    ).with_run(GAP, apart=["tied"])
    return series.rows().select(*df.columns, "tied", "racha.*")


def test_runs_partitioned_by_derived_column_match_reference(spark, any_scale):
    all_series = [
        list(generate_series(key, count))
        for key, count in {"A": 600, "B": 500, "C": 30, "D": 1}.items()
    ]
    df = spark.createDataFrame([row for series in all_series for row in series], SCHEMA)
    assert_rows(
        compute_ties_and_runs(df),
        [row for series in all_series for row in reference_ties_and_runs(series)],
    )


def test_empty_input_returns_no_runs(spark):
    assert compute_ties_and_runs(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_all_steps_share_one_shuffle(spark, measure):
    time_col = F.timestamp_seconds("id").cast("timestamp_ntz").alias("fecha")
    df = spark.range(10_000).select(
        (F.col("id") % 50).alias("key"),
        time_col,
        "id",
        (F.col("id") % 3).alias("valor"),
    )
    result_df = compute_ties_and_runs(df)
    with measure() as metrics:
        result_df.write.format("noop").mode("overwrite").save()
    assert metrics.rows_shuffled == 10_000

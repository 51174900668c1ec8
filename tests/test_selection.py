"""Order statistics of large columns."""

from __future__ import annotations

from larder.operators.selection import lower_median


def test_median_computes_its_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def row(i):
        computed.add(1)
        return (None if i % 5 == 0 else i * i,)

    rows = spark.createDataFrame(spark.sparkContext.range(1, 20001, numSlices=4).map(row), "value BIGINT")
    values = sorted(i * i for i in range(1, 20001) if i % 5)
    assert lower_median(rows, "value") == values[(len(values) - 1) // 2]
    assert computed.value == 20000
    assert lower_median(rows.where("value < 0"), "value") is None

"""Splitting rows by a bitmap of keys."""

from sharewise.llm.tables import split_by_key


def test_no_row_with_a_key_is_missed(spark):
    numbers = [0, 1, -1, 63, 64, 2**63 - 1, -(2**63), *(i * 0x9E3779B97F4A7C % 2**63 for i in range(500))]
    rows = spark.createDataFrame([(n, str(n)) for n in [*numbers, numbers[3]]], "key long, text string")
    keys = spark.createDataFrame([(n, 1) for n in numbers[::3]], "key long, other int")
    near, others = split_by_key(rows, keys, "key")
    found, rest = [r.key for r in near.collect()], [r.key for r in others.collect()]
    assert near.columns == others.columns == ["key", "text"]
    assert sorted(found + rest) == sorted([*numbers, numbers[3]])
    assert set(numbers[::3]) <= set(found) and len(found) < 200
    assert split_by_key(rows, keys.limit(0), "key")[0].isEmpty()

"""What is exported reads back unchanged, and a write never deletes its own input."""

from __future__ import annotations

import pytest

from tradewise.sources.sinks import read_csv_report, write_csv_report, write_table


def test_csv_keeps_every_value(spark, tmp_dir):
    values = ["Peru", " Peru ", 'a "quoted" word', "back\\slash", "two\nlines", "a,b", "", None, "NULL", '"']
    df = spark.createDataFrame(list(enumerate(values)), "id int, value string")
    write_csv_report(df, f"{tmp_dir}/report")
    got = read_csv_report(spark, f"{tmp_dir}/report", df.schema).orderBy("id")
    assert [r.value for r in got.collect()] == values


@pytest.mark.parametrize("target", ["data/orders", "data", "data/"])
def test_write_refuses_to_delete_its_input(spark, tmp_dir, target):
    with pytest.raises(ValueError):
        write_table(spark.range(1), f"{tmp_dir}/{target}", reading_from=f"{tmp_dir}/data/orders")

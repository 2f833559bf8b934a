"""Round trips through the interchange formats, on rows the tests build."""

import math
import os
import zipfile
from panelwise.sources import files
from panelwise.sources.statements import statement_schema


def _rows(spark):
    # Made-up statements with the awkward values an export can hold.
    data = [
        ("c1", "2024-01-05", 0.1, 1e-300, "CR", "-1", 1),
        ("c1", "2024-02-05", None, float("nan"), "", None, 2),
        ("c2", "2024-01-07", float("inf"), -2.5, "XZ", "O", 3),
        ("c2", "2024-01-07", float("-inf"), 123456.789, " CO", "U", 4),
    ]
    schema = statement_schema(["customer_ID", "S_2", "B_1", "P_2", "D_63", "D_64", "line_no"])
    return spark.createDataFrame(data, schema)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_feather_files_of_tasks_without_rows_are_read(spark, scratch):
    folder, rows = os.path.join(scratch, "feather-empty"), spark.range(0, 3, 1, 3)
    assert len(files.write_feather(rows.where("id <> 1"), folder)) == 3
    assert sorted(r["id"] for r in files.read_feather(spark, folder, rows.schema).collect()) == [0, 2]


def test_feather_round_trip_and_manifest(spark, scratch):
    df = _rows(spark)
    out = os.path.join(scratch, "feather")
    first = files.write_feather(df.repartition(3), out)
    second = files.write_feather(df.repartition(2), out)
    assert files.manifest_files(out) == second and set(first).isdisjoint(second)
    back = files.read_feather(spark, out, df.schema)
    got = sorted(back.collect(), key=lambda r: r["line_no"])
    want = sorted(df.collect(), key=lambda r: r["line_no"])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(g[c], w[c]) for c in df.columns)
    only_b1 = files.read_feather(spark, out, df.select("B_1").schema)
    assert only_b1.columns == ["B_1"] and only_b1.count() == 4

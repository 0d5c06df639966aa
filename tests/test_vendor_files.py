"""Wide vendor files and attribution files, made up for the tests, with odd names in them."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from barloom.sources.attributions import CSV, path_key, read_attributions
from barloom.sources.wide import read_wide_bars


def write(folder: str, **files: str) -> None:
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as file:
            file.write(text)


def test_wide_files(spark):
    """Any order of columns and spread of symbols; the first of two files with one bar counts."""
    folder = tempfile.mkdtemp()
    write(folder, a='Close BRK.B,Date,Volume BRK.B,"Close A,""B"" é",Adj Close BRK.B\n'
                    "1.5,2020-01-02 00:00:00,12.0,,7\n,2020-01-03,,nan,7\n2.5,1999-12-31,1,2,7\n",
          b="Date,Open BRK.B,Close BRK.B,High -X Y,Note -X Y\n2020-01-02,9,9,3.25,n\n2020-01-06,4,n/a,,n\n")
    got = sorted(map(tuple, read_wide_bars(spark, folder).collect()))
    assert got == [("-X Y", dt.date(2020, 1, 2), None, 3.25, None, None, None),
                   ("BRK.B", dt.date(2020, 1, 2), None, None, None, 1.5, 12),
                   ("BRK.B", dt.date(2020, 1, 6), 4.0, None, None, None, None)]
    early = read_wide_bars(spark, folder, {"Adj Close": "close"}, start="1990-01-01").collect()
    assert {(r.symbol, r.close, r.open) for r in early} == {("BRK.B", 7.0, None)} and len(early) == 3
    early = read_wide_bars(spark, folder, start="1990-01-01").where("symbol LIKE 'A%'").collect()
    assert [(r.symbol, r.close) for r in early] == [('A,"B" é', 2.0)]


def test_bars_leave_their_line_behind(spark):
    """What is copied for each symbol of a line doesn't grow with the number of its cells."""
    folder = tempfile.mkdtemp()
    write(folder, a="Date,Close A,Close B\n2020-01-02,1,2\n")
    plan = read_wide_bars(spark, folder)._jdf.queryExecution().executedPlan()
    made = [line for line in plan.toString().splitlines() if "Generate " in line and "series#" in line]
    assert made and not any(c in line.split("),")[-1] for line in made for c in ("cells#", "value#"))


def test_attribution_files(spark):
    """Run and symbol come back from the path, and other files add nothing."""
    folder = tempfile.mkdtemp() + "/runs"
    names = ["Close", " close ", 'a "b", c', "", "NaN"]
    rows = [(1, s, "feature", n, v) for s in ("A/B", " é%20", "") for n, v in zip(names, [1.5, None, float("nan"), 0.0, 2.0])]
    rows += [(2, "A/B", "step", str(i), float(i)) for i in range(3)]
    keys = ["run_id", "symbol", "by"]
    files = spark.createDataFrame(rows, "run_id long, symbol string, by string, name string, value double")
    (files.withColumn("symbol", path_key(F.col("symbol"))).repartition(*keys)
     .write.partitionBy(*keys).options(**CSV).csv(folder))
    write(folder, metrics="run_id,rmse\n1,2\n")
    write(f"{folder}/run_id=1", summary="name,value\nClose,2\n")
    got = {tuple(r) for r in read_attributions(spark, folder).collect()}
    assert got == {(i, s, n if by == "feature" else None, int(n) if by == "step" else None,
                    None if v is None or v != v else v) for i, s, by, n, v in rows}

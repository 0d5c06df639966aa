"""Vendor files in the wide layout: a line per date, a column per field and symbol.

Each CSV file has a header line of its own, so files may hold any symbols, in any order. Files
are read line by line, in splits; only the positions in their headers are matched by file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..operators.bars import first_per_key

#: From the vendor's fields to the columns of bars.
FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}


def _cells(header: Column) -> Column:
    """The cells of a CSV header; those in quotes without them."""
    cells = F.regexp_extract_all(header, F.lit(r'("(?:[^"]|"")*"|[^,]*)(?:,|$)'), F.lit(1))
    return F.transform(cells, lambda c: F.when(c.startswith('"'), F.replace(
        F.regexp_replace(c, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(c))


def _positions(headers: DataFrame, fields: Mapping[str, str], date: str) -> DataFrame:
    """Per file, where its date stands, and for each symbol where its fields stand."""
    cells = headers.select("file", F.posexplode(_cells(F.col("value"))).alias("at", "cell"))
    field, symbol = F.lit(None), F.lit(None)
    for name in sorted(fields, key=len):  # a longer name decides over one that it begins with
        own = F.startswith("cell", F.lit(f"{name} "))
        field = F.when(own, F.lit(fields[name])).otherwise(field)
        symbol = F.when(own, F.substring("cell", len(name) + 2, 1 << 30)).otherwise(symbol)
    cells = cells.select("file", "at", (F.col("cell") == date).alias("dated"),
                         field.cast("string").alias("field"), symbol.cast("string").alias("symbol"))
    columns = list(dict.fromkeys(fields.values()))
    series = cells.groupBy("file", "symbol").agg(
        F.min(F.when(F.col("dated"), F.col("at"))).alias("date_at"),
        *[F.min(F.when(F.col("field") == c, F.col("at"))).alias(c) for c in columns])
    return series.groupBy("file").agg(
        F.min("date_at").alias("date_at"),
        F.collect_list(F.when(F.col("symbol").isNotNull(), F.struct("symbol", *columns))).alias("series"))


def read_wide_bars(spark: SparkSession, path: str, fields: Mapping[str, str] = FIELDS,
                   start: str = "2000-01-01", date: str = "Date") -> DataFrame:
    """Bars of all wide CSV files under ``path``, from ``start`` on.

    A column's header is a field, a space and a symbol, such as ``Close BRK B``; symbols stay as
    they stand there. ``fields`` maps the fields to the columns open, high, low, close and
    volume; a column without a field gives NULL, and fields that aren't mapped are ignored. Cells
    that are empty, NaN or no number are missing. A date on which a symbol has no value is no bar.
    Of several files that hold a symbol and date, the first one by name counts."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        "value", F.col("_metadata.file_path").alias("file"))
    is_header = F.col("value").rlike(f'(^|,)"?{date}"?(,|$)')
    places = _positions(lines.where(is_header), fields, date)
    rows = (lines.where(~is_header).join(places, "file")
            .select("file", "date_at", "series",
                    F.split(F.replace("value", F.lit('"'), F.lit("")), ",", -1).alias("cells"))
            .withColumn("date", F.substring(F.get("cells", F.col("date_at")), 1, 10).try_cast("date"))
            .where(F.col("date") >= F.to_date(F.lit(start))))
    values = ["open", "high", "low", "close", "volume"]
    # A bar takes only its own cells along, not the whole line.
    own = F.transform("series", lambda of: F.struct(
        of["symbol"].alias("symbol"),
        *[(F.get("cells", of[c]) if c in fields.values() else F.lit(None).cast("string")).alias(c)
          for c in values]))
    rows = rows.select("file", "date", F.inline(own))

    def number(column: str) -> Column:
        value = nan_to_null(F.col(column).try_cast("double"))
        if column == "volume":  # vendors write whole numbers beside missing ones as 12.0
            value = F.coalesce(F.col(column).try_cast("bigint"), value.try_cast("bigint"))
        return value.alias(column)

    bars = rows.select("symbol", "date", *[number(c) for c in values], "file")
    bars = bars.where(F.coalesce(*[F.col(c).cast("double") for c in values]).isNotNull())
    return first_per_key(bars, ["symbol", "date"], ["file"], values)

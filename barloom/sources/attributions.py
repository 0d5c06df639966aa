"""Attribution files that forecasting runs leave behind, one per run, symbol and kind.

The files hold names and values only; run and symbol stand in their path:
``run_id=<id>/symbol=<encoded symbol>/by=<feature or step>/<any name>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null

#: How the files are written and read, so that names come back exactly.
CSV = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
       "ignoreTrailingWhiteSpace": False}
_PLACE = r"/run_id=(-?[0-9]+)/symbol=x([0-9A-F]*)/by=(feature|step)/[^/]+\.csv$"


def path_key(text: Column) -> Column:
    """Any text in letters and digits that every file system keeps apart and takes."""
    return F.concat(F.lit("x"), F.hex(F.encode(text, "UTF-8")))


def read_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """All attribution files under ``folder`` as one table; other files add no rows.

    Returns run_id, symbol, feature (NULL in files by step), step (NULL in files by feature) and
    value, NULL where it is missing or NaN."""
    place = F.col("_metadata.file_path")
    rows = (spark.read.options(**CSV, multiLine=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
            .schema("name string, value string").csv(folder).where(place.rlike(_PLACE)))
    kind = F.regexp_extract(place, _PLACE, 3)
    name = F.coalesce("name", F.lit(""))  # CSV files don't tell an empty name from none
    return rows.select(
        F.regexp_extract(place, _PLACE, 1).cast("long").alias("run_id"),
        F.decode(F.unhex(F.regexp_extract(place, _PLACE, 2)), "UTF-8").alias("symbol"),
        F.when(kind == "feature", name).alias("feature"),
        F.when(kind == "step", name.try_cast("int")).alias("step"),
        nan_to_null(F.col("value").try_cast("double")).alias("value"))

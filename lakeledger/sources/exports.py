"""Read XML exports of any size by letting many tasks share one file.

An XML parser must begin at the start of a file, so one file means one task. The text reader
cuts at a separator instead, wherever a file is divided: with the record's end tag as separator,
each piece holds one record, which Spark parses on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleansing import strip_spaces


def read_xml_export(spark: SparkSession, path: str, schema: str, tag: str = "event") -> DataFrame:
    """One row per ``tag`` element of all XML files under ``path``.

    ``schema`` lists the child elements to read and their types. Text loses white space (as
    in Unicode) at its ends, and is NULL if nothing else is left; otherwise it is unchanged. Elements of
    the same name must not be nested, and the end tag must not stand inside comments or CDATA.
    """
    pieces = spark.read.option("lineSep", f"</{tag}>").text(path)
    begins = rf"(?s)^.*?(?=<{tag}[\s>])"
    records = (pieces.where(F.col("value").rlike(rf"<{tag}[\s>]"))
               .select(F.concat(F.regexp_replace("value", begins, ""), F.lit(f"</{tag}>")).alias("x")))
    parsed = records.select(F.from_xml("x", schema, {"ignoreSurroundingSpaces": "false",
                                                     "mode": "FAILFAST"}).alias("r")).select("r.*")
    return parsed.select(*[
        F.nullif(strip_spaces(f.name), F.lit("")).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name) for f in parsed.schema.fields])

"""One standard name for all spellings of a city."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = r"[\t-\r \u00a0]+"


def _normalized(text: Column, form: str, without: str = "$^") -> Column:
    """``text`` in a Unicode normal form, without the characters that fit ``without``. Spark has no function for it."""
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: re.sub(without, "", unicodedata.normalize(form, x)), na_action="ignore")

    return F.pandas_udf(normalize, "string")(text)


def tidy_city(city: Column, state: Column) -> Column:
    """Accents joined to their letters (NFC), single spaces, and no state behind the name (``CAMPINAS - SP``)."""
    name = F.btrim(F.regexp_replace(_normalized(city, "NFC"), BLANKS, " "))
    ending = F.concat(F.lit(" - "), state)
    return F.when(name.endswith(ending), F.btrim(F.substring(name, F.lit(1), F.length(name) - F.length(ending)))).otherwise(name)


def without_accents(text: Column) -> Column:
    return _normalized(text, "NFD", r"[\u0300-\u036f]")


def city_name_reconciliation(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every spelling of a city in the clean tables with its rows and the city's standard name.

    Spellings belong together if state and tidy form agree but for accents. The tidy form with most rows is the
    standard; of equals, the first by code point. Rows without a city are left out and a missing state is a state of
    its own. Rows are counted per spelling first, so the rest works on few rows.
    """
    named = [
        table.select(F.col(state).alias("state"), F.col(city).alias("city"))
        for table, state, city in (
            (customers, "estado_cliente", "cidade_cliente"), (sellers, "estado_vendedor", "cidade_vendedor"),
            (geolocation, "estado", "cidade"),
        )
    ]
    rows = named[0].unionByName(named[1]).unionByName(named[2]).where(F.col("city").isNotNull())
    spellings = rows.groupBy("state", "city").agg(F.count(F.lit(1)).alias("row_count"))
    spellings = spellings.withColumn("tidy", tidy_city(F.col("city"), F.col("state")))
    spellings = spellings.withColumn("plain", without_accents(F.col("tidy")))
    total = F.sum("row_count").over(Window.partitionBy("state", "plain", "tidy"))
    best = F.min(F.struct(-F.col("total"), "tidy")).over(Window.partitionBy("state", "plain"))
    return spellings.withColumn("total", total).select("state", "city", "row_count", best["tidy"].alias("standard_city"))

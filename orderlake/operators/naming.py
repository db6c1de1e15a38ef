"""One spelling for each name, so that a region or product typed in several ways is reported once.

Two texts are spellings of one name when they are equal apart from case, white space around them,
and composed or decomposed Unicode form. Accents and inner white space tell names apart.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.operators.joins import checked_broadcast
from orderlake.schema import TEXT_COLUMNS


def name_key(text: str) -> str:
    """The same text for all spellings of a name."""
    # Letters whose folded form is longer, such as the German sharp s, only lose their case.
    folded = (c.casefold() if len(c.casefold()) == 1 else c.lower() for c in unicodedata.normalize("NFD", text))
    return unicodedata.normalize("NFD", "".join(folded)).strip()


@F.pandas_udf(StringType())
def _name_keys(texts: pd.Series) -> pd.Series:
    return texts.map(name_key)


def replaced_spellings(sales: DataFrame) -> DataFrame:
    """(field, spelling, chosen): every spelling that gives way to one that more orders use.

    On a tie the smallest by code point is chosen. Orders are counted per combination of names
    before anything else, so keys are only made for distinct spellings.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in TEXT_COLUMNS]))
    combinations = sales.groupBy(*TEXT_COLUMNS).count()
    used = combinations.select("count", pairs.alias("p")).where("p.spelling IS NOT NULL").groupBy(
        "p.field", "p.spelling").agg(F.sum("count").alias("orders"))
    of_name = Window.partitionBy("field", _name_keys("spelling")).orderBy(F.desc("orders"), "spelling")
    return used.select("field", "spelling", F.first("spelling").over(of_name).alias("chosen")).where("spelling <> chosen")


def conform_names(sales: DataFrame) -> DataFrame:
    """Replace every spelling in the five text columns by the one that most orders use in that column.

    Nulls stay null. Applied to its own result it changes nothing.
    """
    columns = sales.columns
    replaced = replaced_spellings(sales).persist(StorageLevel.MEMORY_AND_DISK)
    for c in TEXT_COLUMNS:
        lookup = replaced.where(F.col("field") == c).select(F.col("spelling").alias(c), "chosen")
        sales = sales.join(checked_broadcast(lookup), c, "left").withColumn(c, F.coalesce("chosen", c)).drop("chosen")
    replaced.unpersist()
    return sales.select(*columns)

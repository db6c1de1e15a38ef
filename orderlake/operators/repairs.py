"""Repair of feed rows whose missing or misformatted values follow from the rest of the feed.

Only values that leave no choice are filled in, and rows that are valid as they landed stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import strict_iso_date
from orderlake.functions.money import derive_financials
from orderlake.operators.joins import checked_broadcast
from orderlake.schema import MEASURE_COLUMNS, MEASURE_TYPES, TEXT_COLUMNS

#: Ways to write a day, each with the places of year, month and day among its groups.
DAY_FORMATS = [
    (r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", (1, 2, 3)),
    (r"\A([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z", (1, 2, 3)),
    (r"\A([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z", (3, 2, 1)),
    (r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", (1, 2, 3)),
]


def repaired_date(text: Column) -> Column:
    """The day named by ``text`` as yyyy-MM-dd, without white space or a time; other text is kept."""
    day = F.regexp_replace(F.regexp_replace(text, r"(?U)\A\s+|\s+\z", ""), r"(?s)[T ].*", "")
    found = [F.when(day.rlike(pattern), F.concat_ws("-", *[F.lpad(F.regexp_extract(day, pattern, at), n, "0") for at, n in zip(places, (4, 2, 2))]))
             for pattern, places in DAY_FORMATS]
    written = F.coalesce(*found)
    return F.when(strict_iso_date(written).isNotNull(), written).otherwise(text)


def _consistent(m: dict[str, Column]) -> Column:
    """True when measures follow from each other and the discount is a fraction."""
    gross = derive_financials(m["units_sold"], m["unit_price"], m["discount_pct"], m["cost"])["gross_revenue"]
    net = derive_financials(F.lit(1), m["gross_revenue"], m["discount_pct"], m["cost"])["net_revenue"]
    return ((m["gross_revenue"] == gross) & (m["net_revenue"] == net) & (m["profit"] == m["net_revenue"] - m["cost"])
            & m["discount_pct"].between(0, 1))


def repaired_measures() -> dict[str, Column]:
    """Each measure, filled in where it is a row's only null one and a single value is consistent."""
    units, price, discount, gross, net, cost, profit = map(F.col, MEASURE_COLUMNS)
    # Discounts that give the same net revenue follow each other around the exact quotient, so if
    # there are several, two of these three are among them.
    near = F.least(F.greatest(F.round((1 - F.try_divide(net, gross)) * 10000), F.lit(0)), F.lit(10000))
    near = F.coalesce(near, F.lit(0))
    # A factor of zero leaves the other one open: 0 and 1 then both fit.
    candidates = {
        "units_sold": [F.coalesce(F.round(F.try_divide(gross, price)), F.lit(0)), F.when(price == 0, F.lit(1))],
        "unit_price": [F.coalesce(F.round(F.try_divide(gross, units), 2), F.lit(0)), F.when(units == 0, F.lit(1))],
        "discount_pct": [(near + i) / 10000 for i in (-1, 0, 1)],
        "gross_revenue": [units * price],
        "net_revenue": [profit + cost],
        "cost": [net - profit],
        "profit": [net - cost],
    }
    n_null = sum((F.col(c).isNull().cast("int") for c in MEASURE_COLUMNS), F.lit(0))
    filled = {}
    for name, values in candidates.items():
        typed = F.array(*[v.try_cast(MEASURE_TYPES[name].simpleString()) for v in values])
        fitting = F.filter(typed, lambda v: _consistent({c: v if c == name else F.col(c) for c in MEASURE_COLUMNS}))
        filled[name] = F.when(F.col(name).isNull() & (n_null == 1) & (F.size(fitting) == 1), F.try_element_at(fitting, F.lit(1))).otherwise(F.col(name))
    return filled


def repair_feed(feed: DataFrame) -> DataFrame:
    """The feed with every repair made.

    A date in another common form becomes yyyy-MM-dd. A null text takes the one that other rows of the
    order have, if they agree. A row's only null measure takes the value that the others leave.
    """
    columns = feed.columns
    lacking = " OR ".join(f"{c} IS NULL" for c in TEXT_COLUMNS)
    orders = feed.where(f"order_id IS NOT NULL AND ({lacking})").select("order_id").distinct()
    texts = feed.join(checked_broadcast(orders), "order_id", "left_semi").groupBy("order_id").agg(
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"known_{c}") for c in TEXT_COLUMNS])
    found = feed.join(checked_broadcast(texts), "order_id", "left")
    return found.withColumns({"order_date": repaired_date(F.col("order_date"))}
                             | {c: F.coalesce(c, f"known_{c}") for c in TEXT_COLUMNS} | repaired_measures()).select(*columns)

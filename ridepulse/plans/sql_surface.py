"""The SQL surface: the store tables, three report views and the dynamic fare
function, registered in a session for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.columns import FLAG_FALL, PER_KM, PER_MINUTE
from ridepulse.plans.reports import daily_revenue, demand_by_hour, top_drivers
from ridepulse.schema import STORE_TABLES

VIEWS = ("daily_revenue", "top_drivers", "demand_by_hour")
FUNCTIONS = ("dynamic_fare",)

# A SQL function, so the fare rule is inlined into plans like any expression.
DYNAMIC_FARE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION dynamic_fare(km DECIMAL(8,2), minutes BIGINT, factor DECIMAL(3,2))
RETURNS DECIMAL(10,2)
RETURN CAST(round(round({FLAG_FALL} + {PER_KM} * km + {PER_MINUTE} * minutes, 2) * factor, 2) AS DECIMAL(10,2))
"""


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register tables, report views and the fare function; list what is registered."""
    for name in STORE_TABLES:
        tables[name].createOrReplaceTempView(name)
    t = tables
    daily_revenue(t["trips"]).createOrReplaceTempView("daily_revenue")
    top_drivers(t["trips"], t["vehicles"], t["drivers"], t["ratings"]).createOrReplaceTempView("top_drivers")
    demand_by_hour(t["trips"]).createOrReplaceTempView("demand_by_hour")
    spark.sql(DYNAMIC_FARE_FUNCTION)
    return registered(spark)


def registered(spark: SparkSession) -> DataFrame:
    """Registered names and kinds, as the session catalog reports them."""
    views = spark.sql("SHOW VIEWS").filter(F.col("isTemporary")).select(F.lower("viewName").alias("name"))
    views = views.filter(F.col("name").isin(*STORE_TABLES, *VIEWS)).select(
        "name", F.when(F.col("name").isin(*VIEWS), "view").otherwise("table").alias("kind")
    )
    funcs = spark.sql("SHOW USER FUNCTIONS").select(F.lower(F.col("function")).alias("name"))
    funcs = funcs.filter(F.col("name").isin(*FUNCTIONS)).select("name", F.lit("function").alias("kind"))
    return views.unionByName(funcs)


REGISTER_SQL_SURFACE_SQL = """
SELECT * FROM (VALUES
  ('drivers', 'table'), ('vehicles', 'table'), ('customers', 'table'), ('trips', 'table'),
  ('ratings', 'table'), ('fare_audit', 'table'), ('daily_revenue', 'view'), ('top_drivers', 'view'),
  ('demand_by_hour', 'view'), ('dynamic_fare', 'function')
) AS r(name, kind)
"""

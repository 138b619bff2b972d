"""The zone dimension, published from the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import tables


def build_dim_zones(lookup: DataFrame) -> DataFrame:
    """Zone dimension: ``locationid`` as int and 'Boro' renamed 'Green' in service_zone.

    The lookup may arrive with LocationID as text; ids compare as numbers.
    Unknown zones are kept here and filtered only where a model needs known
    zones.
    """
    return lookup.select(
        F.col("LocationID").cast("int").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zones(dim: DataFrame) -> DataFrame:
    """Zones with a real borough: neither NULL nor 'Unknown'."""
    return dim.where(F.col("borough").isNotNull() & (F.col("borough") != F.lit("Unknown")))


def dim_zones_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_dim_zones(tables.read_table(spark, tables_dir, tables.ZONES))


DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough, Zone AS zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zone_lookup"""

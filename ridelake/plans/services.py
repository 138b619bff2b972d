"""How each trip service names its columns and what staging adds to it."""

from __future__ import annotations

from dataclasses import dataclass

from ridelake import tables


@dataclass(frozen=True)
class TripService:
    name: str            # lower-case service name used in lake paths
    label: str           # service_type value in the facts
    table: str           # raw table name
    pickup: str          # pickup time column of the raw table
    dropoff: str         # drop-off time column of the raw table
    has_trip_type: bool  # green trips carry trip_type and ehail_fee
    stage_view: str      # name of the published staging view


GREEN = TripService("green", "Green", tables.GREEN, "lpep_pickup_datetime",
                    "lpep_dropoff_datetime", True, "stg_green_trips")
YELLOW = TripService("yellow", "Yellow", tables.YELLOW, "tpep_pickup_datetime",
                     "tpep_dropoff_datetime", False, "stg_yellow_trips")

TRIP_SERVICES = {s.name: s for s in (GREEN, YELLOW)}

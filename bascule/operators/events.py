"""Bridge state feed operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bascule.constants import BRIDGE_ZONE
from bascule.functions.time import local_to_utc


def localize_bridge_events(events: DataFrame, zone: str = BRIDGE_ZONE) -> DataFrame:
    """One row per ``event_id`` with ``event_time``, the feed's local time as UTC.

    The feed gives Swedish wall-clock text; ``zone`` defaults to
    Europe/Stockholm with daylight saving.  Pass ``Etc/GMT+1`` to reproduce
    legacy feature values, which read it as UTC-1 all year.
    """
    return (events.dropDuplicates(["event_id"])
                  .select("event_id", "formatted_time",
                          local_to_utc("formatted_time", zone).alias("event_time"), "state"))

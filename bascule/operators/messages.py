"""Decoding and validating landed AIS message lines.

A line is parsed once with a declared schema (``from_json``), so malformed
fields become null instead of failing the job, and each message is sorted
into "valid" or a quarantine reason.  Everything is a narrow, per-row
projection; the only shuffle is the removal of replayed copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bascule.constants import COLLECTION_BOX, DEFAULT_ALLOW_TYPES, DEFAULT_SKIP_TYPES
from bascule.functions.geo import box_predicate
from bascule.functions.time import parse_ais_time
from bascule.schemas import MESSAGE_SCHEMA

METADATA_KEYS = ("MMSI", "ShipName", "latitude", "longitude", "time_utc")

DECODED_COLUMNS = (
    "msg_seq", "received_at", "message_type", "ship_id", "ship_name", "latitude", "longitude", "time",
    "dim_a", "dim_b", "dim_c", "dim_d", "length", "width",
    "eta_day", "eta_hour", "eta_minute", "eta_month", "destination",
    "ship_type", "ship_heading", "ship_speed", "event_time",
)

# Quarantine reasons, in the order they are tested.
REASONS = ("not_json", "no_type", "no_metadata", "bad_mmsi", "bad_time")


def hull_size(dim: Column) -> tuple[Column, Column]:
    """Length (bow to stern, A + B) and width (port to starboard, C + D) from an AIS dimension struct."""
    return dim["A"] + dim["B"], dim["C"] + dim["D"]


def _payload(dim: Column | None = None, ship_type: Column | None = None,
             heading: Column | None = None, speed: Column | None = None,
             eta: Column | None = None, destination: Column | None = None) -> Column:
    """The payload part of a decoded row as one struct; absent parts are null."""
    def of(c: Column | None, dtype: str) -> Column:
        return c if c is not None else F.lit(None).cast(dtype)
    d = (lambda k: dim[k]) if dim is not None else (lambda k: None)
    return F.struct(
        of(d("A"), "int").alias("dim_a"), of(d("B"), "int").alias("dim_b"),
        of(d("C"), "int").alias("dim_c"), of(d("D"), "int").alias("dim_d"),
        of(hull_size(dim)[0] if dim is not None else None, "int").alias("length"),
        of(hull_size(dim)[1] if dim is not None else None, "int").alias("width"),
        of(eta["Day"] if eta is not None else None, "int").alias("eta_day"),
        of(eta["Hour"] if eta is not None else None, "int").alias("eta_hour"),
        of(eta["Minute"] if eta is not None else None, "int").alias("eta_minute"),
        of(eta["Month"] if eta is not None else None, "int").alias("eta_month"),
        of(destination, "string").alias("destination"),
        of(ship_type, "int").alias("ship_type"),
        of(heading, "int").alias("ship_heading"),
        of(speed, "double").alias("ship_speed"),
    )


def _dispatch(msg: Column) -> Column:
    """The first payload kind present under ``Message`` decides the fields read."""
    ssd = msg["ShipStaticData"]
    aton = msg["AidsToNavigationReport"]
    pos_a = msg["PositionReport"]
    pos_b = msg["StandardClassBPositionReport"]
    ext_b = msg["ExtendedClassBPositionReport"]
    static = msg["StaticDataReport"]
    long_range = msg["LongRangeAisBroadcastMessage"]
    return (F.when(ssd.isNotNull(), _payload(dim=ssd["Dimension"], ship_type=ssd["Type"], eta=ssd["Eta"],
                                             destination=ssd["Destination"]))
             .when(aton.isNotNull(), _payload(dim=aton["Dimension"], ship_type=aton["Type"]))
             .when(pos_a.isNotNull(), _payload(heading=pos_a["TrueHeading"], speed=pos_a["Sog"]))
             .when(pos_b.isNotNull(), _payload(heading=pos_b["TrueHeading"], speed=pos_b["Sog"]))
             .when(ext_b.isNotNull(), _payload(dim=ext_b["Dimension"], ship_type=ext_b["Type"],
                                               heading=ext_b["TrueHeading"]))
             .when(static.isNotNull(), _payload(dim=static["ReportB"]["Dimension"],
                                                ship_type=static["ReportB"]["ShipType"]))
             .when(long_range.isNotNull(), _payload(ship_type=long_range["ShipType"]))
             .otherwise(_payload()))


def _parsed(landing: DataFrame) -> DataFrame:
    """Each line parsed twice, into the declared schema and into a variant that tells its form.

    The parsing runs inside a one-row generator (``inline``): the optimizer
    does not push filters on its results below a generator, so a filter such
    as "only quarantined lines" never re-parses the line once per reference.
    A repeated key is accepted; its last value counts.
    """
    landing.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col("line")
    # The schema's parser ignores text behind an object and turns a number into text.  As the only element of a
    # list, an object has nothing behind it, and the list tells the type of its values.
    parsed = F.struct(F.from_json(line, MESSAGE_SCHEMA).alias("_j"),
                      F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).alias("_list"))
    rows = landing.select("msg_seq", "received_at", "line", F.inline(F.array(parsed)))

    def at(path: str) -> Column:
        return F.try_variant_get("_list", path, "variant")

    kind = F.schema_of_variant(at("$[0].MessageType"))
    is_object = F.when(at("$[0]").isNull() | at("$[1]").isNotNull(), False).otherwise(
        kind.isNotNull() | F.schema_of_variant(at("$[0]")).startswith("OBJECT"))
    has_keys = reduce(lambda a, b: a & b, [at(f"$[0].MetaData.{k}").isNotNull() for k in METADATA_KEYS])
    return rows.select("msg_seq", "received_at", "line", "_j", is_object.alias("_is_object"),
                       F.coalesce(kind == "STRING", F.lit(False)).alias("_type_is_text"), has_keys.alias("_has_keys"))


def classify_messages(landing: DataFrame) -> DataFrame:
    """Parse every landed line: decoded columns, ``is_decoded`` and ``reason``.

    ``is_decoded``: the line is a JSON object with a string ``MessageType``.
    ``reason``: the first failed test among not_json, no_type, no_metadata,
    bad_mmsi and bad_time, or null for a valid message.  Copies are not
    removed here.
    """
    j = F.col("_j")
    is_object = F.col("_is_object")
    has_type = is_object & j["MessageType"].isNotNull() & F.col("_type_is_text")
    has_meta = F.col("_has_keys")
    meta = j["MetaData"]

    def meta_field(name: str) -> Column:
        return F.when(F.col("_has_meta"), meta[name])

    payload = _dispatch(j["Message"])
    decoded = _parsed(landing).select(
        "msg_seq", "received_at", "line", "_j",
        is_object.alias("_is_object"), has_type.alias("_has_type"), has_meta.alias("_has_meta"))
    decoded = decoded.select(
        "msg_seq", "received_at", "line", "_is_object", "_has_type", "_has_meta",
        meta["MMSI"].alias("_mmsi"),
        F.when(F.col("_has_type"), j["MessageType"]).alias("message_type"),
        meta_field("MMSI").alias("ship_id"), meta_field("ShipName").alias("ship_name"),
        meta_field("latitude").alias("latitude"), meta_field("longitude").alias("longitude"),
        meta_field("time_utc").alias("time"),
        *[payload[c].alias(c) for c in ("dim_a", "dim_b", "dim_c", "dim_d", "length", "width",
                                        "eta_day", "eta_hour", "eta_minute", "eta_month",
                                        "destination", "ship_type", "ship_heading", "ship_speed")])
    decoded = decoded.withColumn("event_time", parse_ais_time("time"))
    reason = (F.when(~F.col("_is_object"), "not_json")
               .when(~F.col("_has_type"), "no_type")
               .when(~F.col("_has_meta"), "no_metadata")
               .when(F.col("_mmsi").isNull(), "bad_mmsi")
               .when(F.col("event_time").isNull(), "bad_time"))
    return (decoded.withColumn("reason", reason)
                   .withColumn("is_decoded", F.col("_has_type"))
                   .drop("_is_object", "_has_type", "_has_meta", "_mmsi"))


def decode_messages(landing: DataFrame) -> DataFrame:
    """One flat row per distinct ``msg_seq`` whose line is a JSON object with a string MessageType."""
    c = classify_messages(landing)
    # Rows repeating msg_seq are exact copies, so a distinct over the decoded
    # columns removes them; as grouping keys they allow a hash aggregation
    # with map-side partial results (dropDuplicates would sort on strings).
    return c.where("is_decoded").select(*DECODED_COLUMNS, "reason").distinct()


def quarantine_messages(landing: DataFrame) -> DataFrame:
    """Lines that cannot feed consolidation, one per ``msg_seq``, with the first failing reason."""
    c = classify_messages(landing)
    return (c.where(F.col("reason").isNotNull())
             .select("msg_seq", "received_at", "reason", "line")
             .distinct())


def valid_messages(landing: DataFrame) -> DataFrame:
    """Decoded messages that passed every test, one per ``msg_seq``."""
    return decode_messages(landing).where(F.col("reason").isNull()).drop("reason")


def message_type_filter(df: DataFrame, skip: Sequence[str] = DEFAULT_SKIP_TYPES,
                        allow: Sequence[str] = DEFAULT_ALLOW_TYPES) -> DataFrame:
    """Drop types in ``skip``; then keep types in ``allow`` (everything when it is empty)."""
    t = F.col("message_type")
    keep = ~t.isin(*skip) if skip else F.lit(True)
    if allow:
        keep = keep & t.isin(*allow)
    return df.where(F.coalesce(keep, F.lit(False)))


def box_filter(df: DataFrame, box: Sequence[float] = COLLECTION_BOX) -> DataFrame:
    """Rows inside an inclusive (lat, lat, lon, lon) box; null positions are outside."""
    return df.where(box_predicate("latitude", "longitude", box))

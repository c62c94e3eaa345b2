"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

_DIM = T.StructType([T.StructField(k, T.IntegerType()) for k in "ABCD"])

# One landed AIS message line, parsed.  Only the fields some job reads are
# declared; everything else in the line is ignored by the parser.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("MessageType", T.StringType()),
    T.StructField("MetaData", T.StructType([
        T.StructField("MMSI", T.LongType()),
        T.StructField("ShipName", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("time_utc", T.StringType()),
    ])),
    T.StructField("Message", T.StructType([
        T.StructField("ShipStaticData", T.StructType([
            T.StructField("Eta", T.StructType([
                T.StructField("Day", T.IntegerType()),
                T.StructField("Hour", T.IntegerType()),
                T.StructField("Minute", T.IntegerType()),
                T.StructField("Month", T.IntegerType()),
            ])),
            T.StructField("Destination", T.StringType()),
            T.StructField("Type", T.IntegerType()),
            T.StructField("Dimension", _DIM),
        ])),
        T.StructField("AidsToNavigationReport", T.StructType([
            T.StructField("Dimension", _DIM),
            T.StructField("Type", T.IntegerType()),
        ])),
        T.StructField("PositionReport", T.StructType([
            T.StructField("TrueHeading", T.IntegerType()),
            T.StructField("Sog", T.DoubleType()),
        ])),
        T.StructField("StandardClassBPositionReport", T.StructType([
            T.StructField("TrueHeading", T.IntegerType()),
            T.StructField("Sog", T.DoubleType()),
        ])),
        T.StructField("ExtendedClassBPositionReport", T.StructType([
            T.StructField("Dimension", _DIM),
            T.StructField("Type", T.IntegerType()),
            T.StructField("TrueHeading", T.IntegerType()),
        ])),
        T.StructField("StaticDataReport", T.StructType([
            T.StructField("ReportB", T.StructType([
                T.StructField("Dimension", _DIM),
                T.StructField("ShipType", T.IntegerType()),
            ])),
        ])),
        T.StructField("LongRangeAisBroadcastMessage", T.StructType([
            T.StructField("ShipType", T.IntegerType()),
        ])),
    ])),
])

# Landing table: one row per delivered line.
LANDING_SCHEMA = T.StructType([
    T.StructField("msg_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# The 19 archive columns in archive order, as stored (ETA parts are doubles
# because the writer stored integer columns holding nulls as floats).
ARCHIVE_COLUMNS = (
    "ship_id", "ship_name", "latitude", "longitude", "time",
    "dim_a", "dim_b", "dim_c", "dim_d", "length", "width",
    "eta_day", "eta_hour", "eta_minute", "eta_month", "destination",
    "ship_type", "ship_heading", "ship_speed",
)
ETA_COLUMNS = ("eta_day", "eta_hour", "eta_minute", "eta_month")

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("ship_id", T.LongType()),
    T.StructField("ship_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("dim_a", T.IntegerType()),
    T.StructField("dim_b", T.IntegerType()),
    T.StructField("dim_c", T.IntegerType()),
    T.StructField("dim_d", T.IntegerType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("eta_day", T.DoubleType()),
    T.StructField("eta_hour", T.DoubleType()),
    T.StructField("eta_minute", T.DoubleType()),
    T.StructField("eta_month", T.DoubleType()),
    T.StructField("destination", T.StringType()),
    T.StructField("ship_type", T.IntegerType()),
    T.StructField("ship_heading", T.IntegerType()),
    T.StructField("ship_speed", T.DoubleType()),
])

# The vessel store: the archive without name, ETA parts and destination.
VESSEL_COLUMNS = (
    "ship_id", "latitude", "longitude", "time",
    "dim_a", "dim_b", "dim_c", "dim_d", "length", "width",
    "ship_type", "ship_heading", "ship_speed",
)
VESSEL_KEY = ("ship_id", "time")
VESSEL_SCHEMA = T.StructType([f for f in ARCHIVE_SCHEMA.fields if f.name in VESSEL_COLUMNS])

BRIDGE_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("formatted_time", T.StringType()),
    T.StructField("state", T.IntegerType()),
])

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("prediction", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("datetime_from", T.StringType()),
    T.StructField("datetime_to", T.StringType()),
])
PREDICTION_LOG_KEY = ("datetime_from", "datetime_to")

MODEL_VERSION_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1_weighted", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("label", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("path", T.StringType()),
])

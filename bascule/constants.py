"""Fixed parameters of the bridge-opening forecast.

These values define the place and the feature grid; they must stay equal to
the ones earlier feature tables and models were built with, so values agree.
"""

# The movable bridge the forecast is about (latitude, longitude), degrees.
BRIDGE_LAT = 59.19985816310993
BRIDGE_LON = 17.628248643747433

# Approach polygon around the bridge, vertices as (longitude, latitude) in
# planar degrees, convex, clockwise.
APPROACH_POLYGON = (
    (17.09776409369716, 59.39450752033877),
    (17.58890720737646, 59.4169265974516),
    (18.413654438791557, 58.977659362589186),
    (17.28941977865246, 58.70128810203788),
)

# Subscription area of the message stream: (lat_min, lat_max, lon_min, lon_max).
COLLECTION_BOX = (57.11950799373074, 61.345101156944445, 15.048625225719368, 21.76127140685429)

# Box around the bridge used by the data exploration reports.
NEAR_BRIDGE_BOX = (59.05765799405289, 59.29963293997548, 17.532700031035117, 17.78611651007986)

# Mean Earth radius used by the haversine distance, metres.
EARTH_RADIUS_M = 6371000.0

# Feature grid, label horizon, lags and the near-bridge radius.
GRID_MINUTES = 15
HORIZON_MINUTES = 30
N_LAGS = 5
NEAR_RADIUS_M = 1000.0
HEADING_TOLERANCE_DEG = 10.0
UNKNOWN_HEADING = 511

# Bridge feed wall-clock zone, and the fixed zone of the legacy feature values.
BRIDGE_ZONE = "Europe/Stockholm"
LEGACY_BRIDGE_ZONE = "Etc/GMT+1"

# Collector windows.
WINDOW_MINUTES = 10
TICK_MINUTES = 1
LATE_AFTER_WINDOW = "1 hour"

# Message types the collector skips and allows by default.
DEFAULT_SKIP_TYPES = ("BaseStationReport", "AidsToNavigationReport")
DEFAULT_ALLOW_TYPES = (
    "PositionReport",
    "StandardClassBPositionReport",
    "ShipStaticData",
    "StaticDataReport",
    "ExtendedClassBPositionReport",
    "LongRangeAisBroadcastMessage",
)

# The seven traffic measures of a bucket, in table order.
MEASURES = (
    "moving_boats_count",
    "unique_boats_count",
    "boats_moving_towards_bridge_count",
    "average_width",
    "average_length",
    "boats_closer_than_1km",
    "larger_ship_count",
)
LABEL = "bridge_status"

# Model defaults: boosted trees with a positive-class weight.
MODEL_NAME = "bridge_status_model"
DEFAULT_LEARNING_RATE = 0.1
DEFAULT_MAX_DEPTH = 5
DEFAULT_ROUNDS = 100
DEFAULT_POS_WEIGHT = 8.0
TUNE_LEARNING_RATES = (0.001, 0.01, 0.1)
TUNE_DEPTHS = (1, 3, 5, 7)
TUNE_POS_WEIGHTS = (8.0, 9.0, 10.0, 15.0)
SPLIT_SEED = 42
TEST_FRACTION = 0.2

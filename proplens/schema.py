"""Declared schemas, column groups and fixed values shared by the jobs."""

from pyspark.sql import types as T

# The listing feed, in file order of its columns.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("posted_by", T.StringType()),
        T.StructField("under_construction", T.IntegerType()),
        T.StructField("rera", T.IntegerType()),
        T.StructField("bhk_no", T.IntegerType()),
        T.StructField("bhk_or_rk", T.StringType()),
        T.StructField("square_ft", T.DoubleType()),
        T.StructField("ready_to_move", T.IntegerType()),
        T.StructField("resale", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("price_in_lacs", T.DoubleType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

KEY = "listing_id"
PRICE = "price_in_lacs"
AREA = "square_ft"
BEDROOMS = "bhk_no"
ADDRESS = "address"

# Outlier caps: a listing priced above 2000 lakhs or larger than 30000 sq ft
# is treated as a data error and removed before any analysis.
PRICE_CAP = 2000.0
AREA_CAP = 30000.0
DEFAULT_CAPS = {PRICE: PRICE_CAP, AREA: AREA_CAP}

# State given to listings whose city no list knows.
DEFAULT_STATE = "Other"

# Categorical listing attributes, as the exploration step counts them.
CATEGORY_FEATURES = [
    "posted_by",
    "under_construction",
    "rera",
    "bhk_no",
    "bhk_or_rk",
    "ready_to_move",
    "resale",
]
# Attributes whose price distribution is profiled (bhk_or_rk is only counted).
PROFILE_FEATURES = [
    "posted_by",
    "under_construction",
    "rera",
    "bhk_no",
    "ready_to_move",
    "resale",
]

# Documented levels of the two one-hot encoded attributes, in output order.
POSTED_BY_LEVELS = ["Owner", "Dealer", "Builder"]
BHK_OR_RK_LEVELS = ["BHK", "RK"]

# Numeric columns that are logged and scaled to [0, 1].
SCALED_COLUMNS = ["bhk_no", "square_ft", "price_in_lacs"]

# Feature table columns after the key, label last.
FEATURE_TABLE_COLUMNS = [
    "under_construction",
    "rera",
    "bhk_no",
    "square_ft",
    "ready_to_move",
    "resale",
    "posted_by_owner",
    "posted_by_dealer",
    "posted_by_builder",
    "bhk_or_rk_bhk",
    "state_mean_encoding",
    "price_in_lacs",
]
FEATURES_NO_LABEL = FEATURE_TABLE_COLUMNS[:-1]

# Features judged redundant with another one (ready_to_move mirrors
# under_construction; dealer is implied by the other two posters).
REDUNDANT_FEATURES = ["ready_to_move", "posted_by_dealer"]

# The nine model inputs, in vector order.
MODEL_FEATURES = [c for c in FEATURES_NO_LABEL if c not in REDUNDANT_FEATURES]

# City lists: table name -> (city column, state column), in priority order.
CITY_LISTS = {
    "city_states": ("city", "state"),
    "city_register": ("city", "state"),
    "city_gazetteer": ("city", "admin_name"),
}

# Price segments on the scaled log price: low <= 0.3 < standard <= 0.7 < high.
SEGMENT_CUTS = (0.3, 0.7)
SEGMENTS = ["low", "standard", "high"]

# Model search settings.
DEPTH_GRID = [8, 10, 12, 15]
NUM_FOLDS = 5
NUM_TREES = 100
GBT_ROUNDS = 100
GBT_STEP = 0.1
MODEL_SEED = 42
TRAIN_FRACTION = 0.8

"""Table schemas, column groups and the fixed reference data of the site engine.

Everything here is plain data: Spark schemas of the four input tables, the column
lists that jobs project, the synergy map that drives site scoring, and the limits
that request parameters are clamped to.
"""

from __future__ import annotations

from pyspark.sql import types as T

# -- input tables -----------------------------------------------------------

BBOX_TYPE = T.StructType(
    [
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
    ]
)

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_LIST = T.ArrayType(T.StringType())

PLACE_SCHEMA = T.StructType(
    [
        T.StructField("fsq_place_id", _S),
        T.StructField("name", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("address", _S),
        T.StructField("locality", _S),
        T.StructField("region", _S),
        T.StructField("postcode", _S),
        T.StructField("admin_region", _S),
        T.StructField("post_town", _S),
        T.StructField("po_box", _S),
        T.StructField("country", _S),
        T.StructField("date_created", _S),
        T.StructField("date_refreshed", _S),
        T.StructField("date_closed", _S),
        T.StructField("tel", _S),
        T.StructField("website", _S),
        T.StructField("email", _S),
        T.StructField("facebook_id", _L),
        T.StructField("instagram", _S),
        T.StructField("twitter", _S),
        T.StructField("fsq_category_ids", _LIST),
        T.StructField("fsq_category_labels", _LIST),
        T.StructField("placemaker_url", _S),
        T.StructField("bbox", BBOX_TYPE),
    ]
)

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("change_seq", _L),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("op", _S),
        T.StructField("fsq_place_id", _S),
        T.StructField("date_refreshed", _S),
        T.StructField("name", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("address", _S),
        T.StructField("locality", _S),
        T.StructField("region", _S),
        T.StructField("postcode", _S),
        T.StructField("country", _S),
        T.StructField("date_closed", _S),
        T.StructField("tel", _S),
        T.StructField("website", _S),
        T.StructField("email", _S),
        T.StructField("fsq_category_ids", _LIST),
        T.StructField("fsq_category_labels", _LIST),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", _L),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("endpoint", _S),
        T.StructField("category", _S),
        T.StructField("mode", _S),
        T.StructField("country", _S),
        T.StructField("state", _S),
        T.StructField("min_lat", _S),
        T.StructField("max_lat", _S),
        T.StructField("min_lng", _S),
        T.StructField("max_lng", _S),
        T.StructField("zones", _S),
        T.StructField("row_limit", _S),
        T.StructField("open_only", _S),
    ]
)

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category_id", _S),
        T.StructField("label", _S),
        T.StructField("level", T.IntegerType()),
        T.StructField("name", _S),
        T.StructField("parent_id", _S),
    ]
)

TABLE_SCHEMAS = {
    "places": PLACE_SCHEMA,
    "place_updates": UPDATE_SCHEMA,
    "site_requests": REQUEST_SCHEMA,
    "categories": CATEGORY_SCHEMA,
}

PLACE_COLUMNS = [f.name for f in PLACE_SCHEMA.fields]

# -- column groups ----------------------------------------------------------

LABELS = "fsq_category_labels"
CATEGORY_IDS = "fsq_category_ids"
PLACE_ID = "fsq_place_id"

# Contact projection of the country extract.
CONTACT_COLUMNS = [
    "name",
    "latitude",
    "longitude",
    "address",
    "locality",
    "region",
    "date_closed",
    "tel",
    "website",
    "email",
    LABELS,
]

# Place fields that a change-feed version carries; the merged table keeps these.
MERGED_COLUMNS = [
    PLACE_ID,
    "date_refreshed",
    "name",
    "latitude",
    "longitude",
    "address",
    "locality",
    "region",
    "postcode",
    "country",
    "date_closed",
    "tel",
    "website",
    "email",
    CATEGORY_IDS,
    LABELS,
]

# Separator between the levels of a category path, and the joiners used when a
# label list is matched as one text or shown to a reader.
LEVEL_SEPARATOR = " > "
MATCH_JOINER = "|"
DISPLAY_JOINER = " | "

# -- site scoring reference data ------------------------------------------

# Synergy map: each target business category and the complementary categories
# whose presence nearby makes a grid cell attractive for it. Terms match by
# case-insensitive substring anywhere in a place's labels.
SYNERGY_MAP: dict[str, list[str]] = {
    "Office": ["Cafe", "Dining and Drinking", "Travel and Transportation", "Financial"],
    "Coworking": ["Cafe", "Dining and Drinking", "Technology", "Retail"],
    "Cafe": ["Office", "Education", "Retail", "Health and Medicine"],
    "Dining and Drinking": ["Arts and Entertainment", "Retail", "Travel and Transportation", "Office"],
    "Travel and Transportation": ["Retail", "Dining and Drinking", "Financial"],
    "Education": ["Cafe", "Arts and Entertainment", "Retail", "Travel and Transportation"],
    "Financial": ["Office", "Retail", "Dining and Drinking"],
    "Health and Medicine": ["Retail", "Office", "Travel and Transportation", "Pharmacy"],
    "Retail": ["Dining and Drinking", "Arts and Entertainment", "Travel and Transportation"],
    "Arts and Entertainment": ["Dining and Drinking", "Travel and Transportation", "Retail"],
    "Technology": ["Office", "Coworking", "Education", "Cafe"],
}

TARGETS: list[str] = list(SYNERGY_MAP)

# Every term of the map, targets first, then synergy-only terms, in first-seen order.
TERMS: list[str] = list(
    dict.fromkeys(TARGETS + [t for syn in SYNERGY_MAP.values() for t in syn])
)

MODES = ("smart", "opportunity", "competitive")
DEFAULT_MODE = "smart"

# -- limits -----------------------------------------------------------------

GRID_DEGREES = 0.01  # grid cell edge in degrees
HEURISTIC_MIN_ACTIVITY = 5  # a ranked cell holds more places than this
ML_MIN_ACTIVITY = 2  # a training cell holds more places than this
ML_MIN_CELLS = 10  # fewer training cells than this is an error
CANDIDATE_CELLS = 50  # ranked cells kept before zones are cut
DEFAULT_ZONES = 5
MAX_ZONES = 50
DEFAULT_LIMIT = 1_000_000
MAX_LIMIT = 1_000_000
COUNTRY_PROFILE_LIMIT = 250
STATE_PROFILE_LIMIT = 100
BREAKDOWN_LIMIT = 12
BREAKDOWN_SAMPLE_CAP = 100_000
ML_CELL_CAP = 2_000

# Boosted-tree settings of the site model.
GBT_TREES = 100
GBT_DEPTH = 3
GBT_RATE = 0.1
GBT_SEED = 42

FEATURES = [
    "activity",
    "synergy",
    "target_density",
    "synergy_ratio",
    "competition_ratio",
    "log_activity",
]


def term_column(term: str) -> str:
    """Name of the flag column for a synergy-map term: m_<term lower-cased, spaces as _>."""
    return "m_" + term.lower().replace(" ", "_")

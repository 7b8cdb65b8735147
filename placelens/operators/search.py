"""Place search: composable optional filters and a capped, unordered result.

Filters on stored columns (box bounds, null tests) reach the Parquet scan as
pushed filters; case-insensitive country, state and category tests run as
whole-stage generated code right after the scan.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.columns import (
    all_of,
    display_labels,
    in_box,
    label_text,
    like_ci,
    located,
    search_key,
)
from placelens.schema import DEFAULT_LIMIT, LABELS, MAX_LIMIT, PLACE_ID

# A category search text: letters of any script, digits, '_', white space, '&', ',' or '-'.
CATEGORY_TEXT = re.compile(r"^[\w\s&,\-]+$")

LOCATION_COLUMNS = [
    "name",
    "lat",
    "lng",
    "address",
    "locality",
    "region",
    "postcode",
    "tel",
    "website",
    "email",
    "categories",
    "date_closed",
]


def check_category_text(category: str) -> str:
    """Trimmed category text; ValueError when it holds a character outside the allowed set."""
    text = (category or "").strip()
    if text and not CATEGORY_TEXT.match(text):
        raise ValueError(f"invalid category text {category!r}")
    return text


def clamp_limit(limit: int | None) -> int:
    """Result cap: default 1,000,000, at most 1,000,000; negative is an error."""
    if limit is None:
        return DEFAULT_LIMIT
    limit = int(limit)
    if limit < 0:
        raise ValueError("limit must not be negative")
    return min(limit, MAX_LIMIT)


def location_filter(
    country: str | None = None,
    state: str | None = None,
    category: str | None = None,
    open_only: bool = False,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
    columns: list[str] | None = None,
) -> Column:
    """Predicate of a location search; blank or None arguments mean no filter.

    ``columns`` are the columns of the searched frame; on a prepared table the
    stored keys are used, so a country filter prunes its partition folders.
    """
    columns = list(columns or [])
    conds = [located(), F.col("name").isNotNull()]
    c = (country or "").strip().upper()
    s = (state or "").strip().upper()
    t = check_category_text(category or "")
    if c:
        conds.append(search_key(columns, "country") == F.lit(c))
    if s:
        conds.append(search_key(columns, "region") == F.lit(s))
    if t:
        conds.append(like_ci(label_text(columns), t))
    conds.append(in_box(min_lat, max_lat, min_lng, max_lng))
    if open_only:
        conds.append(F.col("date_closed").isNull())
    return all_of(conds)


def location_record(df: DataFrame) -> DataFrame:
    """The 12-field search record: coordinates renamed lat/lng, labels joined with ' | '."""
    return df.select(
        "name",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
        "address",
        "locality",
        "region",
        "postcode",
        "tel",
        "website",
        "email",
        display_labels(LABELS).alias("categories"),
        "date_closed",
    )


def find_locations(
    places: DataFrame,
    country: str | None = None,
    state: str | None = None,
    category: str | None = None,
    open_only: bool = False,
    limit: int | None = DEFAULT_LIMIT,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
) -> DataFrame:
    """Places meeting every given filter, at most ``limit`` of them, in no order."""
    n = clamp_limit(limit)
    cond = location_filter(country, state, category, open_only, min_lat, max_lat, min_lng, max_lng, places.columns)
    return location_record(places.where(cond)).limit(n)


def locations_json(records: DataFrame) -> DataFrame:
    """One JSON object per search record; null fields are left out."""
    return records.select(F.to_json(F.struct(*LOCATION_COLUMNS)).alias("json"))


# Mean Earth radius in km (IUGG), used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat: float, lng: float) -> Column:
    """Haversine distance in km from (lat, lng) to each row's latitude, longitude."""
    p1, l1 = math.radians(lat), math.radians(lng)
    p2, l2 = F.radians("latitude"), F.radians("longitude")
    h = F.pow(F.sin((p2 - F.lit(p1)) / 2), 2) + F.lit(math.cos(p1)) * F.cos(p2) * F.pow(
        F.sin((l2 - F.lit(l1)) / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def radius_box(lat: float, lng: float, radius_km: float) -> tuple[float, float, float | None, float | None]:
    """Bounds (min_lat, max_lat, min_lng, max_lng) holding every point within ``radius_km``.

    Latitude moves at most radius / R radians; longitude at most
    asin(sin(radius / R) / cos(lat)) while the circle stays clear of a pole and of
    the 180th meridian. Otherwise longitude is left unbounded. Bounds are widened
    by a micro-degree so rounding never drops a row.
    """
    ang = radius_km / EARTH_RADIUS_KM
    eps = 1e-6
    dlat = math.degrees(ang)
    min_lat, max_lat = lat - dlat - eps, lat + dlat + eps
    if ang < math.pi / 2 and math.sin(ang) < math.cos(math.radians(lat)) and -90 < min_lat and max_lat < 90:
        dlng = math.degrees(math.asin(math.sin(ang) / math.cos(math.radians(lat))))
        if -180 <= lng - dlng - eps and lng + dlng + eps <= 180:
            return min_lat, max_lat, lng - dlng - eps, lng + dlng + eps
    return min_lat, max_lat, None, None


def places_within_radius(places: DataFrame, lat: float, lng: float, radius_km: float) -> DataFrame:
    """Located places within ``radius_km`` of (lat, lng), with their distance, in no order.

    A bounding box of the circle filters first (it reaches the Parquet scan as
    pushed filters); the exact great-circle distance decides.
    """
    if radius_km < 0:
        raise ValueError("radius must not be negative")
    box = radius_box(lat, lng, radius_km)
    near = places.where(located() & in_box(*box))
    return (
        near.select(PLACE_ID, "name", "latitude", "longitude", great_circle_km(lat, lng).alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(radius_km))
    )

"""The hotel search-log preset: column names, types, roles and constants.

Operators take column names as arguments; this module holds the defaults for
the hotel layout. One search (``srch_id``) is a group, one hotel (``prop_id``)
an item, and graded relevance is derived from clicks and bookings.
"""

from __future__ import annotations

from pyspark.sql import types as T

GROUP = "srch_id"
ITEM = "prop_id"
TIME = "date_time"
LABEL = "label"

# Competitor columns, stored as rate, inv, rate_percent_diff for competitors 1 to 8.
COMPETITOR_COLUMNS = [
    f"comp{i}_{kind}" for i in range(1, 9) for kind in ("rate", "inv", "rate_percent_diff")
]

# Outcome columns of the labelled log: what the visitor did.
OUTCOME_COLUMNS = ["position", "click_bool", "gross_bookings_usd", "booking_bool"]

_I, _L, _D, _TS = T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

# Stored column order and type of the labelled log (54 columns).
TRAIN_FIELDS = [
    ("srch_id", _L), ("date_time", _TS), ("site_id", _I), ("visitor_location_country_id", _I),
    ("visitor_hist_starrating", _D), ("visitor_hist_adr_usd", _D), ("prop_country_id", _I),
    ("prop_id", _L), ("prop_starrating", _I), ("prop_review_score", _D), ("prop_brand_bool", _I),
    ("prop_location_score1", _D), ("prop_location_score2", _D), ("prop_log_historical_price", _D),
    ("position", _I), ("price_usd", _D), ("promotion_flag", _I), ("srch_destination_id", _L),
    ("srch_length_of_stay", _I), ("srch_booking_window", _I), ("srch_adults_count", _I),
    ("srch_children_count", _I), ("srch_room_count", _I), ("srch_saturday_night_bool", _I),
    ("srch_query_affinity_score", _D), ("orig_destination_distance", _D), ("random_bool", _I),
] + [
    (c, _D if c.endswith("percent_diff") else _I) for c in COMPETITOR_COLUMNS
] + [("click_bool", _I), ("gross_bookings_usd", _D), ("booking_bool", _I)]

TRAIN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRAIN_FIELDS])
# The unlabelled log has the same columns without the four outcome columns (50 columns).
TEST_SCHEMA = T.StructType([f for f in TRAIN_SCHEMA.fields if f.name not in OUTCOME_COLUMNS])
TRAIN_COLUMNS = TRAIN_SCHEMA.fieldNames()
TEST_COLUMNS = TEST_SCHEMA.fieldNames()

OUTCOMES_SCHEMA = T.StructType([
    T.StructField("srch_id", _L), T.StructField("prop_id", _L), T.StructField("position", _I),
    T.StructField("click_bool", _I), T.StructField("gross_bookings_usd", _D),
    T.StructField("booking_bool", _I),
])

# Columns documented as never missing in the labelled log; a row missing one is rejected on ingest.
TRAIN_REQUIRED = [
    "srch_id", "date_time", "site_id", "visitor_location_country_id", "prop_country_id", "prop_id",
    "prop_starrating", "prop_brand_bool", "prop_location_score1", "prop_log_historical_price",
    "position", "price_usd", "promotion_flag", "srch_destination_id", "srch_length_of_stay",
    "srch_booking_window", "srch_adults_count", "srch_children_count", "srch_room_count",
    "srch_saturday_night_bool", "random_bool", "click_bool", "booking_bool",
]
TEST_REQUIRED = [c for c in TRAIN_REQUIRED if c not in OUTCOME_COLUMNS]

# 0/1 flag columns; any other value rejects the row on ingest.
TRAIN_FLAGS = ["prop_brand_bool", "promotion_flag", "srch_saturday_night_bool", "random_bool",
               "click_bool", "booking_bool"]
TEST_FLAGS = TRAIN_FLAGS[:4]

# Id columns compared between the logs when profiling.
ID_COLUMNS = ["srch_id", "site_id", "visitor_location_country_id", "prop_country_id", "prop_id",
              "srch_destination_id"]

# Yes/no flags whose shares are profiled.
SHARE_FLAGS = ["prop_brand_bool", "promotion_flag", "srch_saturday_night_bool", "random_bool"]

# Box-plot presets: ten numeric attributes and three ratings of the labelled log.
NUMERIC_BOX_COLUMNS = [
    "visitor_hist_adr_usd", "prop_location_score1", "prop_location_score2",
    "prop_log_historical_price", "srch_length_of_stay", "srch_booking_window",
    "srch_adults_count", "srch_children_count", "srch_room_count", "srch_query_affinity_score",
]
RATING_BOX_COLUMNS = ["visitor_hist_starrating", "prop_starrating", "prop_review_score"]
BOX_COLUMNS = ["price_usd", "orig_destination_distance"]

# Standard cleaning: constant fills and mean-filled columns.
FILL_CONSTANTS = {
    "orig_destination_distance": -1.0,
    "prop_review_score": -1.0,
    "srch_query_affinity_score": -350.0,
    "prop_location_score2": 0.0,
}
FILL_MEAN_COLUMNS = ["visitor_hist_starrating", "visitor_hist_adr_usd"]

# Second cleaning recipe: sentinel fills.
SENTINEL_CONSTANTS = {
    "orig_destination_distance": -10.0,
    "visitor_hist_starrating": -10.0,
    "visitor_hist_adr_usd": -10.0,
    "prop_review_score": -10.0,
    "srch_query_affinity_score": -350.0,
    "prop_location_score2": 0.0,
}

# Price cap: the top 3% of prices are capped at an order statistic.
PRICE_CAP_UPPER = 0.03

DATE_PARTS = ["month", "hour", "dayofweek"]

# Categorical features of the rankers.
CATEGORICAL_FEATURES = ["dayofweek", "month", "hour", "prop_country_id", "site_id",
                        "visitor_location_country_id"]

# Per-item statistics over both logs.
ITEM_STAT_COLUMNS = ["prop_starrating", "prop_review_score", "prop_location_score1",
                     "prop_location_score2"]

# Columns z-scored by the standardize report.
STANDARDIZE_COLUMNS = ["price_usd", "prop_location_score1", "prop_log_historical_price",
                       "orig_destination_distance", "srch_booking_window", "srch_length_of_stay"]

# Columns never used as model features: keys, time and outcomes.
NON_FEATURES = ["srch_id", "date_time", "prop_id"] + OUTCOME_COLUMNS


def default_features() -> list[str]:
    """The 50 default model features: stored columns minus keys, time and outcomes, then date parts."""
    return [c for c in TRAIN_COLUMNS if c not in NON_FEATURES] + DATE_PARTS


def rate_features() -> list[str]:
    return ["book_probability", "click_probability"]


def item_stat_features() -> list[str]:
    return [f"{c}_{s}" for c in ITEM_STAT_COLUMNS for s in ("mean", "median", "std")]


def composite_features() -> list[str]:
    return ["starrating_diff", "usd_diff", "star_review_diff", "price_order", "price_diff_recent"]


def full_features() -> list[str]:
    """The 69 features of the full table: base, rates, item statistics, composites."""
    return default_features() + rate_features() + item_stat_features() + composite_features()

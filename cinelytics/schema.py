"""Declared schemas of the service's raw tables, with keys and value rules."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names and types of each raw table, in stored order.
TABLE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "plans": (("plan_id", "bigint"), ("plan_name", "string"), ("monthly_price", "decimal(8,2)"),
              ("max_screens", "int"), ("video_quality", "string"), ("max_profiles", "int")),
    "categories": (("category_id", "bigint"), ("category_name", "string"), ("description", "string")),
    "genres": (("genre_id", "bigint"), ("genre_name", "string")),
    "content": (("content_id", "bigint"), ("title", "string"), ("release_year", "int"), ("duration_min", "int"),
                ("synopsis", "string"), ("age_rating", "string"), ("added_at", "timestamp_ntz"),
                ("is_original", "boolean"), ("popularity", "int"), ("category_id", "bigint"), ("owner_id", "bigint")),
    "content_genres": (("content_id", "bigint"), ("genre_id", "bigint")),
    "users": (("user_id", "bigint"), ("user_name", "string"), ("email", "string"), ("phone", "string"),
              ("birth_date", "date"), ("city", "string"), ("registered_at", "timestamp_ntz"), ("status", "string"),
              ("last_paid_at", "timestamp_ntz"), ("plan_id", "bigint"), ("referrer_id", "bigint"),
              ("is_moderator", "boolean")),
    "profiles": (("profile_id", "bigint"), ("user_id", "bigint"), ("profile_name", "string"), ("avatar", "string"),
                 ("profile_type", "string"), ("created_at", "timestamp_ntz")),
    "plays": (("play_id", "bigint"), ("profile_id", "bigint"), ("content_id", "bigint"), ("episode_id", "bigint"),
              ("started_at", "timestamp_ntz"), ("ended_at", "timestamp_ntz"), ("device", "string"),
              ("progress_pct", "decimal(5,2)"), ("ingested_at", "timestamp_ntz")),
    "ratings": (("rating_id", "bigint"), ("profile_id", "bigint"), ("content_id", "bigint"), ("stars", "int"),
                ("review", "string"), ("rated_at", "timestamp_ntz")),
    "favorites": (("profile_id", "bigint"), ("content_id", "bigint"), ("added_at", "timestamp_ntz")),
    "payments": (("payment_id", "bigint"), ("user_id", "bigint"), ("paid_at", "timestamp_ntz"),
                 ("amount", "decimal(8,2)"), ("method", "string"), ("status", "string"), ("period_month", "int"),
                 ("period_year", "int")),
    "account_requests": (("seq", "bigint"), ("kind", "string"), ("requested_at", "timestamp_ntz"),
                         ("user_id", "bigint"), ("email", "string"), ("user_name", "string"), ("phone", "string"),
                         ("birth_date", "date"), ("city", "string"), ("plan_id", "bigint"),
                         ("referrer_id", "bigint")),
    "seasons": (("season_id", "bigint"), ("content_id", "bigint"), ("season_number", "int"), ("season_title", "string"),
                ("season_year", "int")),
    "episodes": (("episode_id", "bigint"), ("season_id", "bigint"), ("episode_number", "int"), ("episode_title", "string"),
                 ("duration_min", "int"), ("synopsis", "string")),
    "content_links": (("source_id", "bigint"), ("target_id", "bigint"), ("link_type", "string"), ("description", "string")),
    "reports": (("report_id", "bigint"), ("reporter_id", "bigint"), ("content_id", "bigint"), ("reason", "string"),
                ("reported_at", "timestamp_ntz"), ("status", "string"), ("moderator_id", "bigint"),
                ("resolved_at", "timestamp_ntz"), ("moderator_note", "string")),
}

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(8,2)": DecimalType(8, 2),
    "decimal(5,2)": DecimalType(5, 2),
}

# Tables that refer to titles and accounts but are delivered and loaded apart from the others.
LINKED_TABLES: tuple[str, ...] = ("seasons", "episodes", "content_links", "reports")
TABLE_NAMES: tuple[str, ...] = tuple(n for n in TABLE_COLUMNS if n not in LINKED_TABLES)

# Column whose value names one delivered row; rows equal in it are copies of one row.
ROW_KEY: dict[str, str | None] = {
    "plans": "plan_id",
    "categories": "category_id",
    "genres": "genre_id",
    "content": "content_id",
    "content_genres": None,
    "users": "user_id",
    "profiles": "profile_id",
    "plays": "play_id",
    "ratings": "rating_id",
    "favorites": None,
    "payments": "payment_id",
    "account_requests": "seq",
    "seasons": "season_id",
    "episodes": "episode_id",
    "content_links": None,
    "reports": "report_id",
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a raw table."""
    return StructType([StructField(c, _TYPES[t], True) for c, t in TABLE_COLUMNS[name]])


def column_types(name: str) -> dict[str, str]:
    """Column name to type name (e.g. 'bigint', 'timestamp_ntz') of a raw table."""
    return dict(TABLE_COLUMNS[name])


# Value domains of the model, exactly as stored.
ACCOUNT_STATUSES = ("ACTIVE", "INACTIVE", "SUSPENDED")
AGE_RATINGS = ("ALL", "+7", "+13", "+16", "+18")
KIDS_AGE_RATINGS = ("ALL", "+7", "+13")
PROFILE_TYPES = ("adult", "kids")
DEVICES = ("phone", "tablet", "tv", "computer")
PAYMENT_METHODS = ("credit_card", "debit_card", "PSE", "Nequi", "Daviplata")
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REFUNDED")
PLAN_NAMES = ("Basic", "Standard", "Premium")

# Range buckets of the play store by start time; upper bounds are exclusive.
PLAY_BUCKETS: tuple[tuple[str, str | None], ...] = (
    ("before_2025", "2025-01-01 00:00:00"),
    ("y2025", "2026-01-01 00:00:00"),
    ("y2026", "2027-01-01 00:00:00"),
    ("later", None),
)

# Thresholds used across reports.
COMPLETE_PCT = 90
FULL_PCT = 100
RATING_GATE_PCT = 50
OVERDUE_DAYS = 30

# Error codes reported by the change jobs and gates.
ERR_NO_DATA = 100
ERR_EMAIL_TAKEN = -20001
ERR_UNKNOWN_PLAN = -20002
ERR_TOO_MANY_PROFILES = -20003
ERR_ACCOUNT_NOT_ACTIVE = -20010
ERR_PROFILE_QUOTA = -20011
ERR_NOT_WATCHED = -20012
ERR_BAD_AMOUNT = -20020
ERR_REQUIRED = -1400
ERR_TOO_LONG = -12899
ERR_CHECK = -2290
ERR_PARENT_MISSING = -2291
ERR_CHILD_FOUND = -2292

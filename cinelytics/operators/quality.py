"""Data-quality checks: required values, widths, value rules, unique keys and references.

The rules are data, so the audits, the admission gates and the checking statements share
one definition. Row-level checks evaluate every rule of a table in a single scan: the
failures of a row become an array that is exploded into violation rows. A rule that is
unknown because of NULLs passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.schema import (
    ACCOUNT_STATUSES,
    AGE_RATINGS,
    DEVICES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PROFILE_TYPES,
    TABLE_COLUMNS,
    column_types,
)
from cinelytics.sources.tables import Tables

# Columns that must hold a value; an empty or blank string counts as missing.
REQUIRED = {
    "plans": ["plan_name", "monthly_price", "max_screens", "video_quality", "max_profiles"],
    "categories": ["category_name"],
    "genres": ["genre_name"],
    "content": ["title", "release_year", "duration_min", "age_rating", "category_id", "owner_id"],
    "users": ["user_name", "email", "birth_date", "city", "registered_at", "status", "plan_id"],
    "profiles": ["user_id", "profile_name", "profile_type"],
    "plays": ["profile_id", "content_id", "started_at", "device"],
    "ratings": ["profile_id", "content_id", "stars"],
    "payments": ["user_id", "paid_at", "amount", "method", "status", "period_month", "period_year"],
}
# The first column of these tables is required as well.
REQUIRED_FIRST = ("plans", "categories", "genres")

# Longest text allowed per column, in characters.
WIDTHS = {
    "users": {"user_name": 80, "email": 100, "phone": 20, "city": 50},
    "content": {"title": 150, "synopsis": 1000},
    "profiles": {"profile_name": 50, "avatar": 100},
    "ratings": {"review": 1000},
    "payments": {"method": 20},
}

EMAIL_PATTERN = r"^.+@.+\..+$"


def _in(col: str, values: tuple[str, ...]) -> Column:
    return F.col(col).isin(list(values))


def _between(col: str, low, high) -> Column:
    return (F.col(col) >= low) & (F.col(col) <= high)


# Value rules per table: name -> predicate that must not be false.
def value_rules() -> dict[str, dict[str, Column]]:
    return {
        "plans": {"plan_price": F.col("monthly_price") > 0},
        "users": {
            "user_status": _in("status", ACCOUNT_STATUSES),
            "user_email": F.col("email").rlike(EMAIL_PATTERN),
            "user_referrer": F.col("referrer_id") != F.col("user_id"),
        },
        "content": {
            "content_year": _between("release_year", 1900, 2100),
            "content_duration": F.col("duration_min") > 0,
            "content_age": _in("age_rating", AGE_RATINGS),
        },
        "profiles": {"profile_type": _in("profile_type", PROFILE_TYPES)},
        "plays": {"play_device": _in("device", DEVICES), "play_progress": _between("progress_pct", 0, 100)},
        "ratings": {"rating_stars": _between("stars", 1, 5)},
        "payments": {
            "payment_amount": F.col("amount") >= 0,
            "payment_month": _between("period_month", 1, 12),
            "payment_method": _in("method", PAYMENT_METHODS),
            "payment_status": _in("status", PAYMENT_STATUSES),
        },
    }


# Primary and unique keys: (table, key name, columns).
UNIQUE_KEYS = (
    ("users", "users_id", ["user_id"]),
    ("users", "users_email", ["email"]),
    ("content", "content_id", ["content_id"]),
    ("profiles", "profiles_id", ["profile_id"]),
    ("profiles", "profiles_name", ["user_id", "profile_name"]),
    ("plays", "plays_key", ["play_id", "started_at"]),
    ("ratings", "ratings_id", ["rating_id"]),
    ("ratings", "ratings_pair", ["profile_id", "content_id"]),
    ("favorites", "favorites_pair", ["profile_id", "content_id"]),
    ("payments", "payments_id", ["payment_id"]),
)

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("users", "plan_id", "plans", "plan_id"),
    ("users", "referrer_id", "users", "user_id"),
    ("profiles", "user_id", "users", "user_id"),
    ("content", "category_id", "categories", "category_id"),
    ("content_genres", "content_id", "content", "content_id"),
    ("content_genres", "genre_id", "genres", "genre_id"),
    ("plays", "profile_id", "profiles", "profile_id"),
    ("plays", "content_id", "content", "content_id"),
    ("ratings", "profile_id", "profiles", "profile_id"),
    ("ratings", "content_id", "content", "content_id"),
    ("favorites", "profile_id", "profiles", "profile_id"),
    ("favorites", "content_id", "content", "content_id"),
    ("payments", "user_id", "users", "user_id"),
)

# The same for the tables that are loaded apart, and the keys that lead to them.
LINKED_KEYS = (
    ("seasons", "content_id", "content", "content_id"),
    ("episodes", "season_id", "seasons", "season_id"),
    ("content_links", "source_id", "content", "content_id"),
    ("content_links", "target_id", "content", "content_id"),
    ("reports", "reporter_id", "users", "user_id"),
    ("reports", "moderator_id", "users", "user_id"),
    ("reports", "content_id", "content", "content_id"),
    ("plays", "episode_id", "episodes", "episode_id"),
)


def first_column(table: str) -> str:
    return TABLE_COLUMNS[table][0][0]


def missing(col: str, dtype: str) -> Column:
    c = F.col(col)
    return c.isNull() | c.rlike(r"^\s*$") if dtype == "string" else c.isNull()


def _row_failures(df: DataFrame, table: str, named: dict[str, Column], extra: dict[str, Column] | None = None) -> DataFrame:
    """Explode the names of failing checks per row: (table_name, rule, row_id[, extras])."""
    failing = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in named.items()]), lambda x: x.isNotNull()
    )
    cols = [F.lit(table).alias("table_name"), F.col(first_column(table)).alias("row_id"), failing.alias("_fails")]
    cols += [v.alias(k) for k, v in (extra or {}).items()]
    return df.select(*cols).select("*", F.explode("_fails").alias("rule")).drop("_fails")


def required_columns(table: str) -> list[str]:
    cols = list(REQUIRED.get(table, []))
    if table in REQUIRED_FIRST:
        cols = [first_column(table)] + cols
    return cols


def check_required(t: Tables) -> DataFrame:
    """Rows with a missing value in a required column: (table_name, column_name, row_id), distinct."""
    out = []
    for table in REQUIRED:
        df = t.table(table)
        types = dict(df.dtypes)
        named = {c: missing(c, types[c]) for c in required_columns(table)}
        out.append(_row_failures(df, table, named).withColumnRenamed("rule", "column_name"))
    return reduce(DataFrame.unionByName, out).select("table_name", "column_name", "row_id").distinct()


def check_widths(t: Tables) -> DataFrame:
    """Text longer than its column allows, counting characters: (table_name, column_name, row_id, length)."""
    out = []
    for table, limits in WIDTHS.items():
        df = t.table(table)
        for col, limit in limits.items():
            out.append(
                df.where(F.length(col) > limit).select(
                    F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col(first_column(table)).alias("row_id"), F.length(col).alias("length"),
                )
            )
    return reduce(DataFrame.unionByName, out).distinct()


def check_rules(t: Tables) -> DataFrame:
    """Rows breaking a value rule (false, not unknown): (table_name, rule, row_id), distinct."""
    out = []
    for table, rules in value_rules().items():
        named = {name: F.coalesce(~cond, F.lit(False)) for name, cond in rules.items()}
        out.append(_row_failures(t.table(table), table, named))
    return reduce(DataFrame.unionByName, out).select("table_name", "rule", "row_id").distinct()


def key_text(cols: list[str], types: dict[str, str]) -> Column:
    parts = [
        F.date_format(c, "yyyy-MM-dd HH:mm:ss") if types[c].startswith("timestamp") else F.col(c).cast("string")
        for c in cols
    ]
    return F.concat_ws("|", *parts)


def check_unique(t: Tables) -> DataFrame:
    """Key values held by two or more rows: (table_name, key_name, key_value, occurrences)."""
    out = []
    for table, key_name, cols in UNIQUE_KEYS:
        df = t.table(table)
        types = dict(df.dtypes)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        dup = df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        out.append(
            dup.select(
                F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                key_text(cols, types).alias("key_value"), "occurrences",
            )
        )
    return reduce(DataFrame.unionByName, out)


def check_references(t: Tables) -> DataFrame:
    """Non-null child ids absent from the parent key: (child_table, child_column, orphan_id, rows).

    The child side is counted per id before the anti join, so a popular id travels once.
    """
    out = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        counts = t.table(child).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("orphan_id")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        keys = t.table(parent).select(F.col(pcol).alias("orphan_id"))
        out.append(
            counts.join(keys, "orphan_id", "left_anti").select(
                F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "orphan_id", "rows"
            )
        )
    return reduce(DataFrame.unionByName, out)


def violations(t: Tables) -> DataFrame:
    """All check results in one shape: (check_name, table_name, rule, row_key, rows)."""
    req = check_required(t).select(
        F.lit("required").alias("check_name"), "table_name", F.col("column_name").alias("rule"),
        F.col("row_id").cast("string").alias("row_key"), F.lit(1).cast("bigint").alias("rows"),
    )
    wid = check_widths(t).select(
        F.lit("widths").alias("check_name"), "table_name", F.col("column_name").alias("rule"),
        F.col("row_id").cast("string").alias("row_key"), F.lit(1).cast("bigint").alias("rows"),
    )
    rul = check_rules(t).select(
        F.lit("rules").alias("check_name"), "table_name", "rule",
        F.col("row_id").cast("string").alias("row_key"), F.lit(1).cast("bigint").alias("rows"),
    )
    uni = check_unique(t).select(
        F.lit("unique").alias("check_name"), "table_name", F.col("key_name").alias("rule"),
        F.col("key_value").alias("row_key"), F.col("occurrences").alias("rows"),
    )
    ref = check_references(t).select(
        F.lit("references").alias("check_name"), F.col("child_table").alias("table_name"),
        F.col("child_column").alias("rule"), F.col("orphan_id").cast("string").alias("row_key"), "rows",
    )
    return req.unionByName(wid).unionByName(rul).unionByName(uni).unionByName(ref)


def audit_summary(v: DataFrame) -> DataFrame:
    """Violations per (check_name, table_name, rule): result rows, or summed rows for references."""
    return v.groupBy("check_name", "table_name", "rule").agg(
        F.when(F.first("check_name") == "references", F.sum("rows")).otherwise(F.count(F.lit(1))).cast("bigint").alias(
            "violations"
        )
    )


AUDITED_TABLES = ("plans", "categories", "genres", "content", "content_genres", "users", "profiles", "plays",
                  "ratings", "favorites", "payments")


def quarantine_reasons(t: Tables, table: str) -> DataFrame:
    """The table's rows, each with `reasons`: the checks it fails (empty when clean)."""
    df = t.table(table)
    types = dict(df.dtypes)
    conds = {f"required:{c}": missing(c, types[c]) for c in required_columns(table)}
    conds.update({f"widths:{c}": F.length(c) > n for c, n in WIDTHS.get(table, {}).items()})
    conds.update({f"rules:{n}": F.coalesce(~c, F.lit(False)) for n, c in value_rules().get(table, {}).items()})
    flagged = df
    for i, (_, key_name, cols) in enumerate([k for k in UNIQUE_KEYS if k[0] == table]):
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        dup = df.where(present).groupBy(*cols).count().where(F.col("count") > 1).select(*cols, F.lit(True).alias(f"_u{i}"))
        flagged = flagged.join(dup, cols, "left")
        conds[f"unique:{key_name}"] = F.coalesce(F.col(f"_u{i}"), F.lit(False))
    for i, (_, col, parent, pcol) in enumerate([k for k in FOREIGN_KEYS if k[0] == table]):
        keys = t.table(parent).select(F.col(pcol).alias(col)).distinct().withColumn(f"_r{i}", F.lit(True))
        flagged = flagged.join(keys, col, "left")
        conds[f"references:{col}"] = F.col(col).isNotNull() & F.col(f"_r{i}").isNull()
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()]), lambda x: x.isNotNull()) if conds else F.array().cast("array<string>")
    return flagged.select(*df.columns, reasons.alias("reasons"))


def _sql_quote(s: str) -> str:
    return s.replace("'", "''")


def _sql_required() -> str:
    parts = []
    types = {}
    for table in REQUIRED:
        types = column_types(table)
        rid = first_column(table)
        for c in required_columns(table):
            cond = f"{c} IS NULL" + (f" OR regexp_matches({c}, '^\\s*$')" if types[c] == "string" else "")
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {rid} AS row_id FROM {table} WHERE {cond}")
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")"


def _sql_widths() -> str:
    parts = []
    for table, limits in WIDTHS.items():
        rid = first_column(table)
        for c, n in limits.items():
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {rid} AS row_id, CAST(length({c}) AS INT) AS length "
                f"FROM {table} WHERE length({c}) > {n}"
            )
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")"


def _in_sql(col: str, values: tuple[str, ...]) -> str:
    return f"{col} IN (" + ", ".join(f"'{_sql_quote(v)}'" for v in values) + ")"


# The value rules as DuckDB predicates, for the checking statements.
RULES_SQL = {
    "plans": {"plan_price": "monthly_price > 0"},
    "users": {
        "user_status": _in_sql("status", ACCOUNT_STATUSES),
        "user_email": f"regexp_matches(email, '{EMAIL_PATTERN}')",
        "user_referrer": "referrer_id <> user_id",
    },
    "content": {
        "content_year": "release_year BETWEEN 1900 AND 2100",
        "content_duration": "duration_min > 0",
        "content_age": _in_sql("age_rating", AGE_RATINGS),
    },
    "profiles": {"profile_type": _in_sql("profile_type", PROFILE_TYPES)},
    "plays": {"play_device": _in_sql("device", DEVICES), "play_progress": "progress_pct BETWEEN 0 AND 100"},
    "ratings": {"rating_stars": "stars BETWEEN 1 AND 5"},
    "payments": {
        "payment_amount": "amount >= 0",
        "payment_month": "period_month BETWEEN 1 AND 12",
        "payment_method": _in_sql("method", PAYMENT_METHODS),
        "payment_status": _in_sql("status", PAYMENT_STATUSES),
    },
}


def _sql_rules() -> str:
    parts = []
    for table, rules in RULES_SQL.items():
        rid = first_column(table)
        for name, cond in rules.items():
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS rule, {rid} AS row_id FROM {table} WHERE NOT ({cond})")
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")"


def _sql_unique() -> str:
    parts = []
    for table, key_name, cols in UNIQUE_KEYS:
        types = column_types(table)
        text = " || '|' || ".join(
            f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if types[c].startswith("timestamp") else f"CAST({c} AS VARCHAR)"
            for c in cols
        )
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(
            f"SELECT '{table}' AS table_name, '{key_name}' AS key_name, {text} AS key_value, count(*) AS occurrences "
            f"FROM {table} WHERE {notnull} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        )
    return " UNION ALL ".join(parts)


def _sql_references() -> str:
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}' AS child_table, '{col}' AS child_column, {col} AS orphan_id, count(*) AS rows "
            f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
            f"GROUP BY {col}"
        )
    return " UNION ALL ".join(parts)


CHECK_REQUIRED_SQL = _sql_required()
CHECK_WIDTHS_SQL = _sql_widths()
CHECK_RULES_SQL = _sql_rules()
CHECK_UNIQUE_SQL = _sql_unique()
CHECK_REFERENCES_SQL = _sql_references()

DATA_QUALITY_AUDIT_SQL = f"""
SELECT 'required' AS check_name, table_name, column_name AS rule, count(*) AS violations FROM ({CHECK_REQUIRED_SQL}) GROUP BY 1, 2, 3
UNION ALL SELECT 'widths', table_name, column_name, count(*) FROM ({CHECK_WIDTHS_SQL}) GROUP BY 1, 2, 3
UNION ALL SELECT 'rules', table_name, rule, count(*) FROM ({CHECK_RULES_SQL}) GROUP BY 1, 2, 3
UNION ALL SELECT 'unique', table_name, key_name, count(*) FROM ({CHECK_UNIQUE_SQL}) GROUP BY 1, 2, 3
UNION ALL SELECT 'references', child_table, child_column, sum(rows) FROM ({CHECK_REFERENCES_SQL}) GROUP BY 1, 2, 3
"""

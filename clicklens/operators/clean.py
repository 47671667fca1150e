"""Cleaning: price cap, constant and mean fills, date parts and the two cleaning recipes.

Statistics that a step learns (the price cap, the fill means) are computed
per group of ``keys`` in one small aggregate, so a tagged union of several
logs is cleaned in one plan with each log using its own values. The learned
tables have one row per group and are broadcast only when that count is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens import schema as S
from clicklens.functions.columns import relevance
from clicklens.operators.quantiles import Target, order_statistics

_ALL = "_all_rows"
BROADCAST_GROUPS = 10_000


def _with_key(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, keys
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _join_small(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    small = stats.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    return df.join(F.broadcast(stats) if small else stats, keys, "left")


def price_cap(df: DataFrame, value: str = "price_usd", keys: list[str] | None = None,
              upper: float = S.PRICE_CAP_UPPER) -> DataFrame:
    """Per group: n non-null values and cap = the k-th smallest, k = n - floor(upper x n)."""
    keys = list(keys or [])
    target = Target("cap", lambda n: n - F.floor(F.lit(upper) * n) - 1)
    return order_statistics(df, keys, value, [target])


def winsorize(df: DataFrame, value: str = "price_usd", keys: list[str] | None = None,
              upper: float = S.PRICE_CAP_UPPER, out: str | None = None,
              cap_col: str | None = None) -> DataFrame:
    """Cap the top ``upper`` share of ``value`` at an order statistic; no lower cap.

    Values above the k-th smallest (k = n - floor(upper x n), ties counted, NULLs
    left out of n) become that value; NULL stays NULL. ``out`` names the capped
    column (default: replace ``value``); ``cap_col`` keeps the cap beside it.
    """
    df, k = _with_key(df, list(keys or []))
    caps = price_cap(df, value, k, upper).select(*k, F.col("cap").alias("_cap"))
    joined = _join_small(df, caps, k)
    capped = F.when(F.col(value) > F.col("_cap"), F.col("_cap")).otherwise(F.col(value))
    res = joined.withColumn(out or value, capped.cast("double"))
    if cap_col:
        res = res.withColumnRenamed("_cap", cap_col)
    else:
        res = res.drop("_cap")
    return res.drop(_ALL) if not keys else res


def fill_constants(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Replace NULL by a constant per column; columns absent from ``df`` are skipped."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present) if present else df


def fill_column_family(df: DataFrame, columns: list[str], value: float = 0) -> DataFrame:
    """Zero-fill a family of columns (such as the competitor columns), skipping absent ones."""
    present = [c for c in columns if c in df.columns]
    return df.fillna(value, subset=present) if present else df


def column_means(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Row-weighted means of the non-null values per group."""
    return df.groupBy(*keys).agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in columns])


def fill_mean(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Replace NULL by the column mean over the rows of the same group (a row-weighted mean).

    Integer columns become doubles first, so a mean of 1.5 is not truncated.
    A column NULL in every row of a group stays NULL there.
    """
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return df
    df, k = _with_key(df, list(keys or []))
    means = column_means(df, columns, k)
    joined = _join_small(df, means, k)
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}")))
    joined = joined.drop(*[f"_mean_{c}" for c in columns])
    return joined.drop(_ALL) if not keys else joined


def date_parts(df: DataFrame, time_col: str = S.TIME,
               parts: list[str] | tuple[str, ...] = ("month", "hour", "dayofweek")) -> DataFrame:
    """Add calendar parts of a zone-less timestamp; unknown part names are ignored.

    Supported: year, month (1-12), day (of month), hour (0-23), dayofweek
    (Monday 0 to Sunday 6) and time_of_day ('HH:MM:SS').
    """
    t = F.col(time_col)
    exprs = {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "dayofweek": F.weekday(t),
        "time_of_day": F.date_format(t, "HH:mm:ss"),
    }
    chosen = {p: exprs[p] for p in parts if p in exprs}
    return df.withColumns(chosen) if chosen else df


def clean(df: DataFrame, keys: list[str] | None = None, cap: bool = True,
          parts: tuple[str, ...] = tuple(S.DATE_PARTS)) -> DataFrame:
    """The standard cleaning step.

    Adds the date parts and drops the timestamp, caps the top 3% of prices at
    an order statistic, then fills: distance -1, review score -1, query
    affinity -350, second location score 0, the visitor history columns with
    their mean (computed before filling), and the 24 competitor columns with 0.
    Caps and means are learned per group of ``keys`` (e.g. per log).
    """
    keys = list(keys or [])
    out = date_parts(df, S.TIME, parts).drop(S.TIME) if S.TIME in df.columns else df
    if cap and "price_usd" in out.columns:
        out = winsorize(out, "price_usd", keys)
    out = fill_mean(out, S.FILL_MEAN_COLUMNS, keys)
    out = fill_constants(out, S.FILL_CONSTANTS)
    out = fill_column_family(out, S.COMPETITOR_COLUMNS, 0)
    return out


def clean_sentinel(df: DataFrame) -> DataFrame:
    """The second cleaning recipe: labels, sentinel fills, no cap, no date parts.

    Adds ``label``, removes the timestamp and outcome columns, fills -10 in the
    distance, visitor history and review columns, -350 in query affinity and 0
    in the second location score and the competitor columns. The hotel id stays
    as a feature.
    """
    out = df.withColumn(S.LABEL, relevance())
    out = out.drop(S.TIME, *S.OUTCOME_COLUMNS)
    out = fill_constants(out, S.SENTINEL_CONSTANTS)
    out = fill_column_family(out, S.COMPETITOR_COLUMNS, 0)
    front = [S.GROUP, S.ITEM, S.LABEL]
    return out.select(*front, *[c for c in out.columns if c not in front])


def null_or_nan(c: str, dtype) -> Column:
    from pyspark.sql import types as T
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def complete_columns(df: DataFrame) -> list[tuple[str, int]]:
    """Columns with no missing value at all, with their 1-based stored place (one aggregate)."""
    fields = df.schema.fields
    row = df.agg(*[F.count_if(null_or_nan(f.name, f.dataType)).alias(f"_m{i}")
                   for i, f in enumerate(fields)]).first()
    return [(f.name, i + 1) for i, f in enumerate(fields) if row[f"_m{i}"] == 0]


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Keep only the columns that have no missing value."""
    return df.select(*[c for c, _ in complete_columns(df)])


def filter_log(df: DataFrame, random_order: bool | None = None, clicked: bool | None = None,
               booked: bool | None = None, group: int | None = None) -> DataFrame:
    """Rows of one ordering type, outcome class or search; unset arguments do not filter.

    Equality filters on stored columns, so they reach the Parquet scan as
    pushed filters.
    """
    cond = F.lit(True)
    if random_order is not None:
        cond = cond & (F.col("random_bool") == (1 if random_order else 0))
    if clicked is not None:
        cond = cond & (F.col("click_bool") == (1 if clicked else 0))
    if booked is not None:
        cond = cond & (F.col("booking_bool") == (1 if booked else 0))
    if group is not None:
        cond = cond & (F.col(S.GROUP) == F.lit(group))
    return df.where(cond)


def drop_non_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep keys (and ``keep``) beside the feature columns; time, outcomes and the label are not features."""
    keep = list(keep if keep is not None else [S.GROUP, S.ITEM])
    non = set(S.NON_FEATURES) | {S.LABEL}
    return df.select(*keep, *[c for c in df.columns if c not in non and c not in keep])

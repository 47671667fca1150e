"""Profiling reports: the tables behind the exploration charts and printed statistics.

Each report is one or two aggregates over the log. Wide reports over many
columns unpivot inside the scan (a narrow explode) and aggregate by column
name, so the shuffle carries one partial buffer per column and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens import schema as S
from clicklens.operators.clean import null_or_nan
from clicklens.operators.quantiles import interpolated_quantiles
from clicklens.session import ensure_checkpoint_dir


def long_values(df: DataFrame, columns: list[str], keys: list[str] | None = None,
                extra: list[str] | None = None, coded: bool = False) -> DataFrame:
    """Unpivot ``columns`` to (keys..., column_name, value double); NULL values are kept.

    With ``coded`` the column is named by its position (an int ``column_name``),
    which keeps shuffled and cached rows small; ``name_column`` maps it back.
    """
    keys = list(keys or [])
    structs = [F.struct((F.lit(i) if coded else F.lit(c)).alias("column_name"), F.col(c).cast("double").alias("value"))
               for i, c in enumerate(columns)]
    return df.select(*keys, *(extra or []), F.explode(F.array(*structs)).alias("_kv")).select(
        *keys, *(extra or []), "_kv.column_name", "_kv.value")


def name_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace a positional ``column_name`` code by the column's name."""
    names = F.array(*[F.lit(c) for c in columns])
    return df.withColumn("column_name", F.element_at(names, F.col("column_name") + 1))


def table_shape(df: DataFrame) -> tuple[int, int]:
    return df.count(), len(df.columns)


def outcome_funnel(df: DataFrame) -> DataFrame:
    """Counts of not clicked, clicked, clicked but not booked, clicked and booked."""
    c, b = F.col("click_bool"), F.col("booking_bool")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c == 0).alias("not_clicked"),
        F.count_if(c == 1).alias("clicked"),
        F.count_if((c == 1) & (b == 0)).alias("clicked_not_booked"),
        F.count_if((c == 1) & (b == 1)).alias("clicked_and_booked"),
        F.count_if((c == 0) & (b == 1)).alias("booked_not_clicked"),
    )


def key_overlap(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Per id column: distinct non-null values in each log, in either (union) and in both (shared).

    One unpivot of both logs and two aggregates: first by (column, value),
    marking membership, then by column.
    """
    def long(df, flag):
        return (df.select(*[F.col(c).cast("long").alias(c) for c in columns])
                .unpivot([], columns, "column_name", "value").withColumn("_f", F.lit(flag)))
    both = long(train, 1).unionByName(long(test, 2)).where(F.col("value").isNotNull())
    per_value = both.groupBy("column_name", "value").agg(F.bit_or("_f").alias("_m"))
    return per_value.groupBy("column_name").agg(
        F.count_if(F.col("_m").bitwiseAND(1) == 1).alias("train_distinct"),
        F.count_if(F.col("_m").bitwiseAND(2) == 2).alias("test_distinct"),
        F.count(F.lit(1)).alias("union"),
        F.count_if(F.col("_m") == 3).alias("shared"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing fraction per column (NaN counts as missing), ordered by fraction then name."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(null_or_nan(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.try_divide(F.col(f"_m{i}"), F.col("_rows")).cast("double").alias("missing"))
        for i, f in enumerate(fields)])).alias("m")).select("m.*")
    w = Window.orderBy("missing", F.col("column_name").cast("binary"))
    return rows.withColumn("ordinal", F.row_number().over(w).cast("int"))


def box_summaries(df: DataFrame, columns: list[str], keys: list[str] | None = None,
                  outlier_cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Box-plot statistics per column (and group of ``keys``), each column dropping its own NULLs.

    Quartiles interpolate linearly at place p x (n - 1); whiskers are the
    furthest values within 1.5 IQR of the quartiles; outliers lie beyond.
    A column without values gets a row with n 0.
    Returns (summary, outlier rows with ``outlier_cols``, column_name, value).
    """
    keys = list(keys or [])
    vals = long_values(df, columns, keys, outlier_cols).where(F.col("value").isNotNull())
    gk = keys + ["column_name"]
    q = interpolated_quantiles(vals, gk, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = vals.join(F.broadcast(q.select(*gk, "_lo", "_hi")), gk)
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    wh = joined.groupBy(*gk).agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    grid = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    if keys:
        grid = df.select(*keys).distinct().crossJoin(F.broadcast(grid))
    summary = grid.join(q.join(wh, gk), gk, "left").select(
        *gk, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))
    outliers = joined.where(~inside).select(*keys, *(outlier_cols or []), "column_name", "value")
    return summary, outliers


def column_drift(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: the share of missing values in each log, and how far apart their values are distributed.

    ``distance`` is the two-sample Kolmogorov-Smirnov distance, the largest difference between the shares of
    values up to any number; NULL if a log has no value in the column. Equal values are counted first. The
    counts are dealt by range, so the shares are running sums within a range on top of the ranges before it.
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    both = (long_values(train.select(*columns, F.lit(0).alias("_log")), columns, ["_log"], coded=True)
            .unionByName(long_values(test.select(*columns, F.lit(1).alias("_log")), columns, ["_log"], coded=True)))
    value = F.when(~F.isnan("value"), F.col("value")).alias("value")
    # Stored, as the borders of the ranges are drawn from a sample and must not change between uses.
    counts = (both.select("_log", "column_name", value).groupBy("column_name", "value")
              .agg(F.count_if(F.col("_log") == 0).alias("_a"), F.count_if(F.col("_log") == 1).alias("_b"))
              .repartitionByRange("column_name", "value").withColumn("_part", F.spark_partition_id()).checkpoint())
    present = F.col("value").isNotNull()
    parts = counts.groupBy("column_name", "_part").agg(
        *[F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(f"{c}_{name}")
          for c in ("_a", "_b") for name, known in (("known", present), ("missing", ~present))])
    column, before = Window.partitionBy("column_name"), Window.partitionBy("column_name").orderBy("_part")
    places = parts.select("column_name", "_part", *[x for c in ("_a", "_b") for x in (
        (F.sum(f"{c}_known").over(before) - F.col(f"{c}_known")).alias(f"{c}_before"),
        F.sum(f"{c}_known").over(column).alias(f"{c}_n"))])
    within = Window.partitionBy("column_name", "_part").orderBy("value")
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(f"{c}_run"), F.col(f"{c}_n"))
    apart = (counts.where(present).join(places, ["column_name", "_part"])
             .withColumns({f"{c}_run": F.sum(c).over(within) for c in ("_a", "_b")})
             .groupBy("column_name").agg(F.max(F.abs(share("_a") - share("_b"))).alias("distance")))
    missing = parts.groupBy("column_name").agg(*[
        F.try_divide(F.sum(f"{c}_missing"), F.sum(F.col(f"{c}_missing") + F.col(f"{c}_known"))).alias(name)
        for c, name in (("_a", "train_missing"), ("_b", "test_missing"))])
    names = spark.createDataFrame([(i,) for i in range(len(columns))], "column_name int")
    out = names.join(missing, "column_name", "left").join(apart, "column_name", "left")
    return name_column(out, columns).select("column_name", "train_missing", "test_missing", "distance")


def position_bias(df: DataFrame) -> DataFrame:
    """Click and booking rate per (ordering type, shown position) that occurs."""
    return df.groupBy("random_bool", "position").agg(
        F.count(F.lit(1)).alias("impressions"),
        (F.count_if(F.col("click_bool") == 1) / F.count(F.lit(1))).alias("click_rate"),
        (F.count_if(F.col("booking_bool") == 1) / F.count(F.lit(1))).alias("booking_rate"),
    )


def month_label(year, month):
    """'Mar 2024': English three-letter month, a space and the year."""
    return F.date_format(F.make_date(year, month, F.lit(1)), "MMM yyyy")


def monthly_searches(train: DataFrame, test: DataFrame, group: str = S.GROUP,
                     time_col: str = S.TIME) -> DataFrame:
    """Searches per calendar month in both logs, each counted once at its earliest time."""
    both = (train.select(group, time_col, F.lit(1).alias("_t"))
            .unionByName(test.select(group, time_col, F.lit(0).alias("_t"))))
    first = both.groupBy("_t", group).agg(F.min(time_col).alias("_ts"))
    per = first.groupBy(F.year("_ts").alias("year"), F.month("_ts").alias("month")).agg(
        F.count_if(F.col("_t") == 1).alias("train_searches"),
        F.count_if(F.col("_t") == 0).alias("test_searches"))
    return per.select("year", "month", month_label(F.col("year"), F.col("month")).alias("label"),
                      "train_searches", "test_searches")


def flag_shares(df: DataFrame, flags: list[str] = S.SHARE_FLAGS) -> DataFrame:
    """Per flag: sum / row count and its complement."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(f"_s{i}") for i, f in enumerate(flags)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.try_divide(F.col(f"_s{i}"), F.col("_n")).cast("double").alias("share_true"))
        for i, f in enumerate(flags)])).alias("s")).select(
        "s.flag", "s.share_true", (F.lit(1.0) - F.col("s.share_true")).alias("share_false"))


def describe(df: DataFrame, columns: list[str], keys: list[str] | None = None,
             columns_by_key: dict | None = None) -> DataFrame:
    """Exact summary per column: count, mean, sample std, min, interpolated quartiles, max.

    Moments and quartiles come from one count of equal values. ``columns_by_key`` limits, per value of
    a single key, which columns get a row (a column with no value gets
    count 0 and NULL statistics).
    """
    keys = list(keys or [])
    vals = long_values(df, columns, keys, coded=True).where(F.col("value").isNotNull())
    gk = keys + ["column_name"]
    q = name_column(interpolated_quantiles(vals, gk, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
                                           moments=True), columns)
    spark = df.sparkSession
    if columns_by_key is not None:
        grid = spark.createDataFrame([(k, c) for k, cols in columns_by_key.items() for c in cols],
                                     f"{keys[0]} string, column_name string")
    elif keys:
        grid = df.select(*keys).distinct().crossJoin(
            F.broadcast(spark.createDataFrame([(c,) for c in columns], "column_name string")))
    else:
        grid = spark.createDataFrame([(c,) for c in columns], "column_name string")
    res = grid.join(q, gk, "left")
    return res.select(*gk, F.coalesce("n", F.lit(0)).cast("long").alias("count"), "mean",
                      F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns; NULL when either is constant.

    MLlib's Correlation sums a k x k co-moment matrix per partition and merges
    the partials in a tree aggregate, so only the k x k result reaches the
    driver; it is returned as one row per ordered pair. Columns are first shifted
    and scaled to [-1, 1], so that very small values keep their precision.
    """
    import math

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    ends = numbers.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(columns) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    varied = [i for i in range(len(columns)) if ends[f"lo{i}"] is not None and ends[f"lo{i}"] < ends[f"hi{i}"]]
    place = {i: n for n, i in enumerate(varied)}
    if varied:
        half = {i: (ends[f"hi{i}"] - ends[f"lo{i}"]) / 2 for i in varied}
        scaled = numbers.select(*[((F.col(columns[i]) - ends[f"lo{i}"]) / half[i] - 1).alias(columns[i]) for i in varied])
        vec = VectorAssembler(inputCols=[columns[i] for i in varied], outputCol="_x", handleInvalid="keep").transform(scaled)
        mat = Correlation.corr(vec, "_x", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            v = float(mat[place[i], place[j]]) if i in place and j in place else math.nan
            rows.append((a, b, None if math.isnan(v) else max(-1.0, min(1.0, v))))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, corr double")


def head_sample(df: DataFrame, n: int = 10_000,
                order: tuple[str, ...] = ("srch_id", "prop_id", "price_usd", "position")) -> DataFrame:
    """The first n rows by the given keys (a fixed development sample), repeats included.

    Remaining columns break ties so the sample does not depend on file order.
    Planned as a per-partition top-n and a merge, not a full sort.
    """
    rest = [c for c in df.columns if c not in order]
    return df.orderBy(*[F.asc_nulls_last(c) for c in list(order) + rest]).limit(n)


def search_outcomes(df: DataFrame, group: str = S.GROUP) -> DataFrame:
    """Per search: ordering type, list length, clicks, bookings, first click and booking position."""
    return df.groupBy(group).agg(
        F.max("random_bool").cast("int").alias("random_bool"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("click_bool") == 1).alias("clicks"),
        F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        F.min(F.when(F.col("click_bool") == 1, F.col("position"))).cast("int").alias("first_click_position"),
        F.min(F.when(F.col("booking_bool") == 1, F.col("position"))).cast("int").alias("booked_position"),
    )


def test_only_items(train: DataFrame, test: DataFrame, item: str = S.ITEM, group: str = S.GROUP) -> DataFrame:
    """Items of the unlabelled log never seen in the labelled one, with their rows and searches."""
    per = test.groupBy(item).agg(F.count(F.lit(1)).alias("test_rows"),
                                 F.count_distinct(group).alias("test_searches"))
    return per.join(train.select(item).distinct(), item, "left_anti")


def numeric_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in exclude and isinstance(
        f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType))]

"""Per-impression and per-item features.

Per-item work is an aggregate keyed by the item, kept as a DataFrame and
joined back; the join is left to Catalyst and AQE (no forced broadcast: the
item table grows with the data, and AQE splits a hot item's skewed partition).
Per-search work is a window partitioned by the search key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens import schema as S
from clicklens.operators.clean import clean


def rating_gaps(df: DataFrame) -> DataFrame:
    """starrating_diff = |visitor stars - hotel stars|; star_review_diff = |review - stars|."""
    return df.withColumns({
        "starrating_diff": F.abs(F.col("visitor_hist_starrating") - F.col("prop_starrating")).cast("double"),
        "star_review_diff": F.abs(F.col("prop_review_score") - F.col("prop_starrating")).cast("double"),
    })


def spend_gap(df: DataFrame) -> DataFrame:
    """usd_diff = visitor's past spend - displayed price, signed."""
    return df.withColumn("usd_diff", (F.col("visitor_hist_adr_usd") - F.col("price_usd")).cast("double"))


def historical_price_gap(df: DataFrame) -> DataFrame:
    """price_diff_recent = |price - e^(log historical price)|; a log price of 0 counts as 1."""
    return df.withColumn("price_diff_recent",
                         F.abs(F.col("price_usd") - F.exp(F.col("prop_log_historical_price"))).cast("double"))


def reciprocal_price_rank(df: DataFrame, group: list[str] | str = S.GROUP, price: str = "price_usd",
                          out: str = "price_order") -> DataFrame:
    """1 / dense rank of the price within its search, cheapest first; NULL price stays NULL."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.asc_nulls_last(price))
    return df.withColumn(out, F.when(F.col(price).isNotNull(),
                                     F.lit(1.0) / F.dense_rank().over(w)).cast("double"))


def composite_features(df: DataFrame, group: list[str] | str = S.GROUP) -> DataFrame:
    """The five composite gaps, in feature-table order."""
    out = rating_gaps(df)
    out = spend_gap(out)
    out = reciprocal_price_rank(out, group)
    out = historical_price_gap(out)
    return out


def item_statistics(pooled: DataFrame, item: str = S.ITEM,
                    columns: list[str] = S.ITEM_STAT_COLUMNS, undefined: float = -1.0) -> DataFrame:
    """Per item: mean, exact median and sample std of each column; undefined results become -1.

    One aggregate keyed by the item with map-side partial aggregation. The
    exact median keeps a count per distinct value of the item, and hotel
    attributes take very few values per hotel, so a hot hotel stays cheap.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.coalesce(F.avg(v), F.lit(undefined)).alias(f"{c}_mean"),
                 F.coalesce(F.median(v), F.lit(undefined)).alias(f"{c}_median"),
                 F.coalesce(F.stddev_samp(v), F.lit(undefined)).alias(f"{c}_std")]
    return pooled.groupBy(item).agg(*aggs)


def position_statistics(train: DataFrame, item: str = S.ITEM) -> DataFrame:
    """Per item, over normally ordered rows: 1 / mean and 1 / median position and the sample std.

    One row per item of the whole log; an item never shown in normal order
    gets NULLs.
    """
    pos = F.when(F.col("random_bool") == 0, F.col("position").cast("double"))
    return train.groupBy(item).agg(
        F.try_divide(F.lit(1.0), F.avg(pos)).alias("position_mean"),
        F.try_divide(F.lit(1.0), F.median(pos)).alias("position_median"),
        F.stddev_samp(pos).alias("position_std"),
    )


def fit_item_rates(train: DataFrame, item: str = S.ITEM, filter_denominator: bool = False) -> DataFrame:
    """Per item of the labelled log: rows, bookings and clicks on normally ordered rows.

    book_probability = bookings / rows. click_probability = clicks on
    non-random rows / all rows (``filter_denominator=True`` divides by the
    non-random rows instead), undefined when the item has no non-random row.
    """
    nonrandom = F.col("random_bool") == 0
    denom = F.count_if(nonrandom) if filter_denominator else F.count(F.lit(1))
    return train.groupBy(item).agg(
        F.count(F.lit(1)).alias("train_rows"),
        (F.count_if(F.col("booking_bool") == 1) / F.count(F.lit(1))).alias("book_probability"),
        F.when(F.count_if(nonrandom) > 0,
               F.count_if(nonrandom & (F.col("click_bool") == 1)) / denom).alias("click_probability"),
    )


def rate_fallbacks(rates: DataFrame) -> DataFrame:
    """One row: the plain mean of each rate over items where it is defined (each item once)."""
    return rates.agg(F.avg("book_probability").alias("_book_fallback"),
                     F.avg("click_probability").alias("_click_fallback"))


def apply_item_rates(df: DataFrame, rates: DataFrame, item: str = S.ITEM) -> DataFrame:
    """Join the rates onto rows by item; missing rates get the cold-start fallbacks."""
    fb = rate_fallbacks(rates)
    joined = (df.join(rates.select(item, "book_probability", "click_probability"), item, "left")
              .crossJoin(F.broadcast(fb)))
    return (joined.withColumn("book_probability", F.coalesce("book_probability", "_book_fallback"))
            .withColumn("click_probability", F.coalesce("click_probability", "_click_fallback"))
            .drop("_book_fallback", "_click_fallback"))


def item_rates(train: DataFrame, test: DataFrame, item: str = S.ITEM) -> DataFrame:
    """One row per item of either log with in_train and both rates, fallbacks applied."""
    rates = fit_item_rates(train, item)
    ids = train.select(item).union(test.select(item)).distinct()
    res = apply_item_rates(ids, rates, item)
    flags = rates.select(item, F.lit(True).alias("in_train"))
    return (res.join(flags, item, "left")
            .select(item, F.coalesce("in_train", F.lit(False)).alias("in_train"),
                    "book_probability", "click_probability"))


def rates_without_own_group(train: DataFrame, item: str = S.ITEM, group: str = S.GROUP) -> DataFrame:
    """One row per (group, item) with the item's rates over the rows of all other groups.

    The rates are those of ``fit_item_rates``. Where the other groups leave one undefined, it is the plain mean
    over the items for which they define it, or NULL if there is none. That mean comes from one sum over all
    items, corrected by the few items of the group itself. It is summed as decimals, so that what is taken out
    leaves no rounding behind and a group's outcomes never show in its own rates.
    """
    nonrandom = F.col("random_bool") == 0
    counts = {"_rows": F.count(F.lit(1)), "_ordered": F.count_if(nonrandom),
              "_booked": F.count_if(F.col("booking_bool") == 1),
              "_clicked": F.count_if(nonrandom & (F.col("click_bool") == 1))}
    cells = train.groupBy(group, item).agg(*[v.alias(k) for k, v in counts.items()])
    totals = cells.groupBy(item).agg(*[F.sum(k).alias(f"_all{k}") for k in counts])

    def rates(rows, ordered, booked, clicked):
        return {"book": F.when(rows > 0, booked / rows), "click": F.when((rows > 0) & (ordered > 0), clicked / rows)}

    def exact(rate):
        return rate.cast("decimal(20,18)")

    every = rates(*[F.col(f"_all{k}") for k in counts])
    others = rates(*[F.col(f"_all{k}") - F.col(k) for k in counts])
    means = totals.agg(*[f(exact(every[r])).alias(f"_{n}_{r}") for r in every for n, f in (("sum", F.sum), ("n", F.count))])
    rows = (cells.join(totals, item).select(group, item, *[exact(v).alias(f"_every_{r}") for r, v in every.items()],
                                            *[v.alias(f"_other_{r}") for r, v in others.items()])
            .crossJoin(F.broadcast(means)))
    of_group = Window.partitionBy(group)

    def filled(r):
        here, left = F.col(f"_every_{r}"), exact(F.col(f"_other_{r}"))
        zero = F.lit(0).cast("decimal(20,18)")
        total = F.col(f"_sum_{r}") - F.sum(F.coalesce(here, zero)).over(of_group) + F.sum(F.coalesce(left, zero)).over(of_group)
        n = F.col(f"_n_{r}") - F.count(here).over(of_group) + F.count(left).over(of_group)
        return F.coalesce(F.col(f"_other_{r}"), F.when(n > 0, total.cast("double") / n))

    return rows.select(group, item, filled("book").alias("book_probability"), filled("click").alias("click_probability"))


def position_corrected_rates(train: DataFrame, item: str = S.ITEM) -> DataFrame:
    """Per item: clicks and bookings, what its slots usually get, and the ratio of the two.

    A slot is an ordering type and a shown position. Rows are counted per item and slot first, so the join with
    the slots' rates and the second aggregate work on counts, not on impressions.
    """
    slot = ["random_bool", "position"]
    cells = train.groupBy(item, *slot).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("click_bool") == 1).alias("clicks"),
                                           F.count_if(F.col("booking_bool") == 1).alias("bookings"))
    slots = cells.groupBy(*[F.col(c).alias(f"_{c}") for c in slot]).agg(
        (F.sum("clicks") / F.sum("rows")).alias("_click_rate"), (F.sum("bookings") / F.sum("rows")).alias("_booking_rate"))
    same = F.col("random_bool").eqNullSafe(F.col("_random_bool")) & F.col("position").eqNullSafe(F.col("_position"))
    sums = cells.join(slots, same).groupBy(item).agg(
        *[F.sum(c).alias(c) for c in ("rows", "clicks", "bookings")],
        F.sum(F.col("rows") * F.col("_click_rate")).alias("expected_clicks"),
        F.sum(F.col("rows") * F.col("_booking_rate")).alias("expected_bookings"))
    return sums.select(item, "rows", "clicks", "expected_clicks", F.try_divide("clicks", "expected_clicks").alias("click_ratio"),
                       "bookings", "expected_bookings", F.try_divide("bookings", "expected_bookings").alias("booking_ratio"))


def feature_table(train: DataFrame, test: DataFrame, rates: bool = True, statistics: bool = True,
                  composites: bool = True, positions: bool = False, rate_rows: DataFrame | None = None) -> DataFrame:
    """The full feature table of both logs, tagged by ``log``, in a fixed feature order.

    Labels, cleaning per log (date parts, price cap, fills), then optionally
    item rates from the labelled log, item statistics over both cleaned logs
    and the composite gaps on cleaned values (fills and the cap come first,
    so fill values enter the statistics). Position statistics are an extra group, off by
    default. ``rate_rows`` are the labelled rows that rates are learnt from, all by default.
    """
    from clicklens.functions.columns import relevance
    train = train.withColumn(S.LABEL, relevance())
    tagged = (train.withColumn("log", F.lit("train"))
              .unionByName(test.withColumn("log", F.lit("test")), allowMissingColumns=True))
    cleaned = clean(tagged, keys=["log"])
    # The gaps come first: their shuffle by search then carries no item features.
    out = composite_features(cleaned, ["log", S.GROUP]) if composites else cleaned
    features = list(S.default_features())
    if rates:
        fitted = fit_item_rates(train if rate_rows is None else rate_rows)
        out = apply_item_rates(out, fitted)
        features += S.rate_features()
    if positions:
        out = out.join(position_statistics(train), S.ITEM, "left")
        features += ["position_mean", "position_median", "position_std"]
    if statistics:
        out = out.join(item_statistics(cleaned), S.ITEM, "left")
        features += S.item_stat_features()
    if composites:
        features += S.composite_features()
    # The shown position is no feature, but pairwise weights need the shown order.
    keys = ["log", S.GROUP, S.ITEM, S.LABEL, "position"]
    return out.select(*keys, *features)

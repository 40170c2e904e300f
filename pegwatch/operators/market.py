"""How assets move together and what follows a warning: the market index, closest commodities and flag outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegwatch import rules
from pegwatch.operators.history import HOUR_MICROS, by_time, numbered_hours, price_before, quality_flag_history
from pegwatch.session import broadcast_if_small

AT = "snapshot_timestamp"
NO_FLAG = "none"
SENT_RETURNS = 500_000  # hourly returns of registry assets that are broadcast: some 30 MB


def market_index(snapshots: DataFrame) -> DataFrame:
    """The market's level per stored hour, chained from 100 at the first one.

    Each step is the mean price ratio of the assets present at both neighbouring stored hours, weighted by their
    earlier market cap, so an asset that enters or leaves moves nothing. Rows are compared per asset and summed per
    hour; only the sums, at most 8,784 a year, are chained in one task.
    """
    earlier = Window.partitionBy("coin_id").orderBy("hour_no")
    rows = snapshots.select("coin_id", AT, "price_usd", "market_cap").join(F.broadcast(numbered_hours(snapshots)), AT)
    pairs = rows.select(
        AT,
        "price_usd",
        (F.col("hour_no") - F.lag("hour_no").over(earlier) == 1).alias("follows"),
        F.lag("price_usd").over(earlier).alias("price_then"),
        F.lag("market_cap").over(earlier).alias("cap_then"),
    )
    counts = F.col("follows") & (F.col("price_usd") > 0) & (F.col("price_then") > 0) & (F.col("cap_then") > 0)
    steps = pairs.groupBy(AT).agg(
        F.count_if(counts).alias("assets"),
        F.sum(F.when(counts, F.col("cap_then") * (F.col("price_usd") / F.col("price_then")))).alias("now"),
        F.sum(F.when(counts, F.col("cap_then"))).alias("then"),
    )
    step = F.coalesce(F.log(F.col("now") / F.col("then")), F.lit(0.0))
    level = F.lit(100.0) * F.exp(F.sum(step).over(Window.orderBy(AT)))
    return steps.select(AT, "assets", level.alias("index_level"))


def closest_commodity(snapshots: DataFrame, registry: DataFrame, common_hours: int = rules.MIN_COMMON_HOURS) -> DataFrame:
    """Per asset outside the registry: the registry asset whose hourly returns correlate most with its own.

    Wrapped, staked and bridged copies show up with a correlation near 1. Pairs need ``common_hours`` hours in which
    both have a return, and returns that vary. The registry's returns are gathered into one row per hour and, up to
    ``SENT_RETURNS`` of them, sent to the tasks. Each asset's history is then shuffled once, and pairs never.
    """
    ids = broadcast_if_small(registry.select("coin_id").where("coin_id IS NOT NULL").distinct())
    price = F.when(F.col("price_usd") > 0, F.col("price_usd"))

    def returns(rows: DataFrame) -> DataFrame:
        change = (price / price_before(price, 1) - 1).alias("r")
        return rows.select("coin_id", AT, "price_usd", "market_cap", change).where("r IS NOT NULL")

    theirs = snapshots.join(ids, "coin_id", "left_semi")
    listed = returns(theirs).groupBy(AT).agg(F.collect_list(F.struct("coin_id", "r", "price_usd")).alias("commodities"))
    if theirs.limit(SENT_RETURNS + 1).count() <= SENT_RETURNS:
        listed = F.broadcast(listed)
    pairs = returns(snapshots.join(ids, "coin_id", "left_anti")).join(listed, AT).select(
        "coin_id", AT, "r", "price_usd", "market_cap", F.explode("commodities").alias("c")
    )
    own, other = F.col("r"), F.col("c.r")
    sums = pairs.groupBy("coin_id", F.col("c.coin_id").alias("commodity_id")).agg(
        F.count(F.lit(1)).alias("common_hours"),
        ((F.min(own) < F.max(own)) & (F.min(other) < F.max(other))).alias("vary"),
        F.covar_pop(own, other).alias("together"),
        (F.stddev_pop(own) * F.stddev_pop(other)).alias("apart"),
        F.max_by(F.struct((F.col("price_usd") / F.col("c.price_usd")).alias("price_ratio"), "market_cap"), AT).alias("last"),
    )
    sums = sums.where(F.col("vary") & (F.col("common_hours") >= common_hours) & (F.col("apart") > 0))
    correlation = F.col("together") / F.col("apart")
    # Rounded for the comparison only: twins must tie whatever order their sums were merged in.
    rank = F.struct((-F.round(correlation, 12)).alias("r"), "commodity_id")
    best = sums.groupBy("coin_id").agg(
        F.min_by(F.struct("commodity_id", correlation.alias("correlation"), "common_hours", "last"), rank).alias("b")
    )
    return best.select("coin_id", "b.commodity_id", "b.correlation", "b.common_hours", "b.last.price_ratio", "b.last.market_cap")


def exact_medians(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """The exact median of ``value`` per group: ``*keys, median``. Nulls are left out.

    No group is gathered or sorted as a whole. Values are counted in about a thousand ordered buckets per factor e;
    only those of the one or two buckets that hold the middle are then looked at one by one. With an even number of
    values the median is the mean of the middle two.
    """
    size = F.floor(F.log1p(F.abs(value)) * 1000 * F.signum(value)).alias("bucket")
    values = values.where(F.col(value).isNotNull()).select(*keys, value, size)
    group = Window.partitionBy(*keys)

    def with_middle(counts: DataFrame, order: str, before: Column) -> DataFrame:
        """Rows of ``counts`` that hold the middle values; ``first`` and ``last`` are the ranks of these."""
        upto = before + F.sum("n").over(group.orderBy(order))
        counts = counts.withColumn("upto", upto)
        return counts.where((F.col("upto") >= F.col("first")) & (F.col("upto") - F.col("n") < F.col("last")))

    buckets = values.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(group)
    buckets = buckets.withColumns({"first": F.floor((total + 1) / 2), "last": F.floor(total / 2) + 1})
    middle = with_middle(buckets, "bucket", F.lit(0))
    middle = middle.select(*keys, "bucket", "first", "last", (F.col("upto") - F.col("n")).alias("before"))
    near = values.join(F.broadcast(middle), [*keys, "bucket"])  # at most two rows a group
    counts = near.groupBy(*keys, value, "first", "last").agg(F.count(F.lit(1)).alias("n"), F.min("before").alias("before"))
    found = with_middle(counts, value, F.min("before").over(group))
    return found.groupBy(*keys).agg(F.avg(value).alias("median"))


def flag_outcomes(coins: DataFrame, snapshots: DataFrame, classes: DataFrame, hours: int = 24) -> DataFrame:
    """What followed each quality flag within ``hours``: drop-outs and price moves, next to snapshots without a flag.

    Only snapshots whose outcome is known count: some asset must be stored exactly ``hours`` later. Always one row per
    flag and one for ``none``.
    """
    gap = hours * HOUR_MICROS
    later = by_time().rangeBetween(gap, gap)
    followed = snapshots.withColumns({"later_rows": F.count(F.lit(1)).over(later), "later_price": F.max("price_usd").over(later)})
    flags = quality_flag_history(coins, followed, classes, keep=("price_usd", "later_rows", "later_price"))
    known = snapshots.select((F.col(AT) - F.expr(f"INTERVAL {int(hours)} HOURS")).alias(AT)).distinct()
    flags = flags.join(F.broadcast(known), AT, "left_semi")  # at most 8,784 hours a year
    raised = F.filter(F.array(*[F.when(F.col(f) == 1, F.lit(f)) for f in rules.FLAG_COLUMNS]), lambda f: f.isNotNull())
    change = F.when(F.col("price_usd") > 0, F.lit(100.0) * (F.col("later_price") / F.col("price_usd") - 1))
    rows = flags.select(
        F.explode(F.when(F.size(raised) > 0, raised).otherwise(F.array(F.lit(NO_FLAG)))).alias("flag"),
        (F.col("later_rows") > 0).alias("listed"),
        change.alias("change"),
    )
    counts = rows.groupBy("flag").agg(F.count(F.lit(1)).alias("snapshots"), F.count_if("listed").alias("still_listed"))
    measures = F.explode(F.create_map(F.lit("change"), F.col("change"), F.lit("move"), F.abs("change"))).alias("measure", "value")
    medians = exact_medians(rows.select("flag", measures), ["flag", "measure"]).groupBy("flag").agg(
        F.max(F.when(F.col("measure") == "change", F.col("median"))).alias("median_change_pct"),
        F.max(F.when(F.col("measure") == "move", F.col("median"))).alias("median_move_pct"),
    )
    names = F.explode(F.array(*[F.lit(f) for f in [*rules.FLAG_COLUMNS, NO_FLAG]])).alias("flag")
    every = snapshots.sparkSession.range(1).select(names)
    return every.join(counts, "flag", "left").join(medians, "flag", "left").select(
        "flag",
        F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        F.coalesce("still_listed", F.lit(0)).alias("still_listed"),
        "median_change_pct",
        "median_move_pct",
    )

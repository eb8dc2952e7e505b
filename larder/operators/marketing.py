"""Return on ad spend: daily spend against sales per channel, and its totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.runtime import MONEY, money_sum


def daily_roas(spend: DataFrame | None, fact: DataFrame) -> DataFrame:
    """Daily spend, attributed revenue and ROAS per channel.

    Both sides are summed per (day, channel) before they meet, then every
    spend key is left-joined to revenue (channel equal to the platform
    exactly), so days and channels without a spend row do not appear.
    Revenue is the fact's net sales; ROAS is null unless spend is positive.
    Without a spend table every revenue key gets spend 0.
    """
    revenue = (fact.groupBy(F.to_date("date").alias("day"), F.col("platform").alias("channel"))
               .agg(money_sum("net_sales").alias("revenue_attributed")))
    if spend is None:
        joined = revenue.withColumn("spend", F.lit(0.0))
    else:
        daily_spend = (spend.where(F.col("channel").isNotNull())
                       .groupBy(F.to_date("date").alias("day"), "channel")
                       .agg(money_sum("spend").alias("spend")))
        joined = daily_spend.join(revenue, ["day", "channel"], "left")
    rev = F.coalesce("revenue_attributed", F.lit(0.0))
    return joined.select(
        "day", "channel", "spend", rev.alias("revenue_attributed"),
        F.when(F.col("spend") > 0, rev / F.col("spend")).alias("roas"),
    )


def roas_summary(daily: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Totals by day, by channel and overall after an optional channel filter.

    ROAS at every level is the ratio of summed revenue to summed spend (null
    when spend sums to 0), never a mean of daily ratios.
    """
    rows = daily.where(F.col("channel").isin(channels)) if channels else daily
    nothing = rows.sparkSession.range(1).select(
        F.lit(None).cast(rows.schema["day"].dataType).alias("day"), F.lit(None).cast("string").alias("channel"),
        F.lit(0.0).alias("spend"), F.lit(0.0).alias("revenue_attributed"), F.lit(0).alias("n"))
    counted = rows.select("day", "channel", "spend", "revenue_attributed", F.lit(1).alias("n")).unionByName(nothing)
    totals = counted.groupingSets([["day"], ["channel"], []], "day", "channel").agg(
        money_sum("spend").alias("spend"),
        money_sum("revenue_attributed").alias("revenue_attributed"),
        F.sum("n").alias("n"),
        F.grouping_id().alias("_gid"),
    ).where("n > 0 or _gid = 3")  # the overall row is there even when no row passes the filter
    level = (F.when(F.col("_gid") == 1, F.lit("day"))
             .when(F.col("_gid") == 2, F.lit("channel"))
             .otherwise(F.lit("overall")))
    spend = F.coalesce("spend", F.lit(0.0))
    revenue = F.coalesce("revenue_attributed", F.lit(0.0))
    return totals.select(
        level.alias("level"), "day", "channel", spend.alias("spend"), revenue.alias("revenue_attributed"),
        F.when(spend != 0, revenue / spend).alias("roas"),
    )


def campaign_results(spend: DataFrame, events: DataFrame, fact: DataFrame) -> DataFrame:
    """Spend, claimed sales and recorded sales of every campaign code, and recorded sales per amount spent.

    Each table is summed per code before they meet, so a campaign's many events and spend rows never repeat its sales.
    """
    columns = ["ad_spend", "event_spend", "claimed_sales", "recorded_sales"]

    def sums(df: DataFrame, code: str, **amounts: str) -> DataFrame:
        values = [F.sum(F.col(amounts[c]).cast(MONEY)) if c in amounts else F.lit(None).cast(MONEY) for c in columns]
        coded = df.withColumn("code", F.upper(F.trim(F.col(code)))).where("code != ''")
        return coded.groupBy(F.col("code").alias("campaign")).agg(*[v.alias(c) for v, c in zip(values, columns)])

    every = (sums(spend, "campaign_id", ad_spend="marketing_spend", claimed_sales="attributed_sales")
             .unionByName(sums(events, "campaign_id", event_spend="marketing_spend_sgd", claimed_sales="attributed_sales_sgd"))
             .unionByName(sums(fact, "campaign", recorded_sales="net_sales")))
    total = every.groupBy("campaign").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in columns])
    spent = F.col("ad_spend") + F.col("event_spend")
    return total.withColumn("roas", F.when(spent > 0, F.col("recorded_sales") / spent))

"""The network of who retweets whom: influence of accounts, and accounts that act together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.staging import stage

STEPS = 5  # steps of the influence iteration that one job computes


def account_influence(retweets: DataFrame, damping: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """``account, retweeted_by, influence`` of every account in the retweet network.

    ``retweets`` has ``user_handle`` and ``retweeted_handle``; rows where one is null or both are
    equal give no link, and repeated ones give one. Influence is PageRank: an account passes on
    ``damping`` of its own, in equal parts, to the accounts it retweets, and what is not passed
    on or comes from accounts that retweet nobody is spread evenly. Influences add up to 1, and
    each is right to within ``tolerance`` of its size.

    Even spreading only scales the result, so the iteration solves ``y = 1 + damping * received y``
    and divides by the sum at the end. Accounts that nobody retweets keep ``y = 1``, and those that
    retweet nobody pass nothing on. Only links between accounts that do both are followed again
    and again; one pass over all links ends the job.

    Tables of accounts meet the links in merge joins. Broadcasting them would send every account
    through the driver once a step.
    """
    links = retweets.where("user_handle <> retweeted_handle").select(F.col("user_handle").alias("source"), F.col("retweeted_handle").alias("account"))
    links = stage(links.distinct())
    sent = links.groupBy(F.col("source").alias("account")).agg(F.count(F.lit(1)).alias("links"))
    received = links.groupBy("account").agg(F.count(F.lit(1)).alias("retweeted_by"))
    accounts = stage(sent.join(received, "account", "full"))
    both = accounts.where("links > 0 AND retweeted_by > 0").select("account").hint("merge")
    givers = accounts.where("links > 0").select(
        F.col("account").alias("source"), (damping / F.col("links")).alias("share"), F.col("retweeted_by").isNotNull().alias("changes")
    )
    shares = stage(links.join(givers.hint("merge"), "source"))

    one = F.lit(1.0).alias("part")
    fixed = shares.where("NOT changes").join(both, "account", "left_semi").select("account", F.col("share").alias("part"))
    base = stage(both.select("account", one).unionByName(fixed).groupBy("account").agg(F.sum("part").alias("part")))
    inner = stage(shares.where("changes").join(both, "account", "left_semi").select("source", "account", "share"))

    def passed_on(over: DataFrame, weight: DataFrame) -> DataFrame:
        weight = weight.select(F.col("account").alias("source"), "weight").hint("merge")
        return over.join(weight, "source").select("account", (F.col("share") * F.col("weight")).alias("part"))

    def total(weight: DataFrame) -> float:
        return weight.agg(F.sum("weight")).first()[0] or 0.0

    # Weights only grow, and what a step adds shrinks by at least ``damping``. So after ``STEPS`` more
    # steps all that is still to come is at most this share of what they added.
    ahead = damping**STEPS / (1 - damping**STEPS)
    weight = base.withColumnRenamed("part", "weight")
    reached, before = total(weight), None
    while before is None or ahead * (reached - before) > tolerance:
        for _ in range(STEPS):
            weight = passed_on(inner, weight).unionByName(base).groupBy("account").agg(F.sum("part").alias("weight"))
        weight = stage(weight)
        before, reached = reached, total(weight)

    givers = shares.where("changes").select("source", "account", "share")
    parts = passed_on(givers, weight).unionByName(shares.where("NOT changes").select("account", F.col("share").alias("part")))
    final = stage(accounts.select("account", one).unionByName(parts).groupBy("account").agg(F.sum("part").alias("weight")))
    everything = final.agg(F.sum("weight").alias("everything"))
    return final.join(accounts.hint("merge"), "account").crossJoin(F.broadcast(everything)).select(
        "account", F.coalesce("retweeted_by", F.lit(0)).cast("long").alias("retweeted_by"), (F.col("weight") / F.col("everything")).alias("influence")
    )


def coordinated_accounts(curated: DataFrame, seconds: int = 60, at_least: int = 2) -> DataFrame:
    """Pairs of accounts that retweeted at least ``at_least`` originals within ``seconds`` of each other.

    Gives ``account_a, account_b`` (in binary order), ``coincidences``, and with ``originals_a`` and
    ``originals_b`` how many originals each retweeted at all. Repeated deliveries change nothing;
    tweets without an author, an original or a readable time take no part.

    An account's retweets of an original count as one visit per stretch of ``seconds``, and visits
    meet only within neighbouring stretches. Accounts that had company on fewer than ``at_least``
    originals are left out first. So are the most visited originals, one fewer than ``at_least``,
    as no pair can owe all its coincidences to them. They are looked up afterwards, for the pairs
    found without them, so even an original with a third of all retweets never pairs its own
    retweeters. That lookup follows the visits of the less active account of each pair.
    """
    retweets = curated.where("user_handle IS NOT NULL AND is_retweet_id IS NOT NULL AND timestamp IS NOT NULL").select(
        F.col("user_handle").alias("account"), F.col("is_retweet_id").alias("original"), F.unix_micros("timestamp").alias("at")
    )
    width = seconds * 1_000_000
    visits = retweets.groupBy("account", "original", F.floor(F.col("at") / width).alias("stretch"))
    visits = stage(visits.agg(F.min("at").alias("first"), F.max("at").alias("last")))
    # Two close retweets lie in the same stretch or in neighbouring ones.
    around = F.explode(F.array(*[F.col("stretch") + step for step in (-1, 0, 1)])).alias("stretch")

    met = visits.select("account", "original", around).groupBy("original", "stretch").agg(F.min("account").alias("one"), F.max("account").alias("other"))
    company = stage(visits.join(met.where("one <> other").select("original", "stretch"), ["original", "stretch"], "left_semi"))
    often = company.groupBy("account").agg(F.count_distinct("original").alias("originals")).where(F.col("originals") >= at_least)
    company = stage(company.join(often, "account", "left_semi").select(*visits.columns))

    hottest = company.groupBy("original").count().orderBy(F.desc("count"), "original").limit(at_least - 1).select("original")
    hottest = F.broadcast(stage(hottest))
    cold, hot = (company.join(hottest, "original", how) for how in ("left_anti", "left_semi"))

    def beside(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("account").alias("other"), "original", around, F.col("first").alias("other_first"), F.col("last").alias("other_last"))

    close = F.greatest(F.col("first") - F.col("other_last"), F.col("other_first") - F.col("last")) <= width
    found = cold.join(beside(cold), ["original", "stretch"]).where(close & (F.col("account") < F.col("other")))
    found = found.groupBy(F.col("account").alias("account_a"), F.col("other").alias("account_b")).agg(F.count_distinct("original").alias("n"))
    found = stage(found)

    active = hot.groupBy("account").agg(F.count(F.lit(1)).alias("visits"))
    both = found.select("account_a", "account_b")
    for side in "ab":
        both = both.join(active.toDF(f"account_{side}", f"visits_{side}"), f"account_{side}")
    fewer = F.col("visits_a") <= F.col("visits_b")
    both = both.select(F.when(fewer, F.col("account_a")).otherwise(F.col("account_b")).alias("account"), F.when(fewer, F.col("account_b")).otherwise(F.col("account_a")).alias("other"))
    again = both.join(hot, "account").join(beside(hot), ["other", "original", "stretch"]).where(close)
    again = again.groupBy(F.least("account", "other").alias("account_a"), F.greatest("account", "other").alias("account_b")).agg(
        F.count_distinct("original").alias("n")
    )
    pairs = found.unionByName(again).groupBy("account_a", "account_b").agg(F.sum("n").alias("coincidences")).where(F.col("coincidences") >= at_least)
    originals = visits.groupBy("account").agg(F.count_distinct("original").alias("originals"))
    for side in "ab":
        pairs = pairs.join(originals.toDF(f"account_{side}", f"originals_{side}"), f"account_{side}")
    return pairs.select("account_a", "account_b", "coincidences", "originals_a", "originals_b")

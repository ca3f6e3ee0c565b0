"""Star analytics: each star with its user, monthly and cumulative growth, summaries.

Stars join users as a plain left join on ``user_id = id``: a user listed k times in the
user table multiplies each of its stars k times.  ``unique_stargazer_users`` reduces the
user table to one row per id for reports that must not be inflated by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclens.functions.expressions import month_of
from synclens.operators.relational import latest_by, order_series, period_counts, running_total

GROWTH_COLUMNS = ("repository", "starred_at_month", "sum_stars", "cumulative_stargazers")


def stars_with_users(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Left join of stars to users on ``user_id = id``."""
    u = users.select(F.col("id").alias("_uid"), "login")
    return stars.join(u, stars["user_id"] == u["_uid"], "left")


def star_detail(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Every star with its user's login; NULL for unknown users."""
    return stars_with_users(stars, users).select(
        "repository", "starred_at", F.col("login").alias("user_login"))


def user_multiplicity(users: DataFrame) -> DataFrame:
    """Rows per user id: how many times each star of that user is counted by the join."""
    return users.groupBy(F.col("id").alias("_uid")).agg(F.count(F.lit(1)).alias("_mult"))


def growth_from_counts(monthly: DataFrame) -> DataFrame:
    """Add the running total per repository (NULL month last) and order the series."""
    out = running_total(monthly, ["repository"], "starred_at_month", "sum_stars",
                        "cumulative_stargazers")
    return order_series(out.select(*GROWTH_COLUMNS), ["repository", "starred_at_month"])


def star_growth(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly and cumulative stars per repository, with stars joined to users exactly as in
    ``star_detail``.  Months without stars have no row.

    Equivalent to counting the joined rows, but the user table is first reduced to one
    count per id, so the join is many-to-one and the large side is aggregated per
    (repository, month) right after it.  Only ids listed more than once change a count, which
    keeps the joined side small.
    """
    mult = user_multiplicity(users).where(F.col("_mult") > 1)
    joined = stars.select("repository", "user_id", month_of("starred_at").alias("starred_at_month")) \
        .join(mult, F.col("user_id") == mult["_uid"], "left")
    monthly = joined.groupBy("repository", "starred_at_month").agg(
        F.sum(F.coalesce("_mult", F.lit(1))).cast("bigint").alias("sum_stars"))
    return growth_from_counts(monthly)


def unique_stargazer_users(users: DataFrame) -> DataFrame:
    """One row per user id.  Among differing rows of an id (a renamed user) the one whose
    login, type and admin flag are smallest, NULL last, is kept."""
    return latest_by(users, ["id"], order=[], tie_break=["login", "user_type", "site_admin"])


def star_growth_unique_users(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly and cumulative stars per repository with each user counted once per star."""
    unique = unique_stargazer_users(users).select(F.col("id").alias("_uid"))
    joined = stars.select("repository", "user_id",
                          month_of("starred_at").alias("starred_at_month")) \
        .join(unique, F.col("user_id") == unique["_uid"], "left")
    monthly = period_counts(joined, ["repository", "starred_at_month"], name="sum_stars")
    return growth_from_counts(monthly)


def repository_star_summary(stars: DataFrame, year: int = 2024) -> DataFrame:
    """Per repository: rows, distinct users, first and last star time, stars in ``year``."""
    return stars.groupBy("repository").agg(
        F.count(F.lit(1)).alias("stars"),
        F.count_distinct("user_id").alias("stargazers"),
        F.min("starred_at").alias("first_star_at"),
        F.max("starred_at").alias("last_star_at"),
        F.count_if(F.year("starred_at") == year).alias(f"stars_{year}"))


def top_repositories(stars: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` repositories with the most distinct stargazers (ties by name), ranked."""
    counts = stars.groupBy("repository").agg(
        F.count_distinct("user_id").alias("stargazers"))
    ranking = [F.desc("stargazers"), F.asc("repository")]
    # The limit keeps n rows, so the rank window below sees n rows in one partition.
    top = counts.orderBy(*ranking).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ranking)).alias("rank"),
                      "repository", "stargazers").orderBy("rank")


def repo_distinct_stargazers_approx(stars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct users per repository.

    HyperLogLog++ with relative standard deviation ``rsd``; its sketches merge map-side, so
    a repository holding a large share of the stars costs no more than a small one.
    """
    return stars.groupBy("repository").agg(
        F.count(F.lit(1)).alias("stars"),
        F.approx_count_distinct("user_id", rsd).alias("approx_stargazers"))



def repository_star_velocity(stars: DataFrame, weeks: int = 4) -> DataFrame:
    """Stars per repository and calendar week (weeks start on Monday), with the stars of
    the trailing ``weeks`` calendar weeks ending with that one.  Weeks without stars have
    no row but still count as weeks in the trailing window.

    Stars are first reduced to one row per (repository, week), so the window per
    repository sees one small row per week however many stars the repository has.
    """
    weekly = stars.where(F.col("starred_at").isNotNull()).groupBy(
        "repository", F.to_date(F.date_trunc("week", "starred_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("stars"))
    index = F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7)
    w = (Window.partitionBy("repository").orderBy(index.cast("bigint"))
         .rangeBetween(-(weeks - 1), Window.currentRow))
    return weekly.select("repository", "week_start", "stars",
                         F.sum("stars").over(w).cast("bigint").alias(f"trailing_{weeks}w_stars"))


# Login suffix that marks automated accounts.
BOT_SUFFIX = "[bot]"


def repository_stargazer_types(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Stars per repository by kind of user: people, bots (type ``Bot`` or a login ending
    in ``[bot]``), organisations, and users with no row.  Each star counts once: users are
    first reduced to one row per id.

    The reduced user table has one row per id, so the star table joins it many-to-one and
    is aggregated per repository right after, partially in every task.
    """
    u = unique_stargazer_users(users).select(F.col("id").alias("_uid"), "login", "user_type")
    kind = (F.when(F.col("_uid").isNull(), "unknown")
            .when((F.col("user_type") == "Bot") | F.col("login").endswith(BOT_SUFFIX), "bot")
            .when(F.col("user_type") == "Organization", "organization")
            .otherwise("user"))
    rows = stars.select("repository", "user_id").join(u, F.col("user_id") == u["_uid"], "left")
    rows = rows.select("repository", kind.alias("kind"))
    return rows.groupBy("repository").agg(
        F.count(F.lit(1)).alias("stars"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_stars")
          for k in ("user", "bot", "organization", "unknown")])

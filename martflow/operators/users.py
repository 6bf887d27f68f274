"""Shop users: profiling, validation and the user and card dimensions.

``shop_users`` is a raw export: every value is text as exported (``age`` included), a
user may appear again in a later export, and ``exported_at`` orders the versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.components import connected_components

from martflow.functions import parse_int_text, rounded_ratio
from martflow.operators.quality import validate

MAX_USER_ID_LENGTH = 20
# Age bands reported by age_band_stats: label, lowest age, highest age (None = open).
AGE_BANDS = [("18-25", 18, 25), ("26-35", 26, 35), ("36-50", 36, 50), ("51+", 51, None)]


def with_age(users: DataFrame) -> DataFrame:
    """Adds ``age_int``: the age text as an integer ('34.0' is 34), NULL otherwise."""
    return users.withColumn("age_int", parse_int_text("age"))


def email_domain(email) -> Column:
    """Everything after the first '@' (case kept); NULL when there is no '@'."""
    e = F.col(email) if isinstance(email, str) else email
    pos = F.instr(e, "@")
    return F.when(pos > 0, F.substring(e, pos + 1, 1 << 30))


def email_domain_counts(users: DataFrame) -> DataFrame:
    """Rows per e-mail domain (NULL included), most frequent first."""
    return (
        users.groupBy(email_domain("email").alias("domain"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("user_count"))
        .orderBy(F.desc("user_count"), F.asc_nulls_last("domain"))
    )


def value_counts(df: DataFrame, key: str, name: str = "count", dropna: bool = False) -> DataFrame:
    """Rows per value of ``key`` (NULL is a value unless ``dropna``), most frequent first."""
    src = df.where(F.col(key).isNotNull()) if dropna else df
    return (
        src.groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias(name))
        .orderBy(F.desc(name), F.asc_nulls_last(key))
    )


def column_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency tables of several columns in one pass: (column_name, value, count)."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def age_band_stats(users: DataFrame) -> DataFrame:
    """Non-null user ids and mean age (2 dp) per age band; all four bands always reported."""
    aged = with_age(users)
    band = None
    for label, lo, hi in AGE_BANDS:
        cond = (F.col("age_int") >= lo) if hi is None else F.col("age_int").between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    stats = (
        aged.withColumn("band", band)
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(
            F.count("user_id").alias("user_count"),
            F.sum("age_int").alias("age_sum"),
            F.count("age_int").alias("age_n"),
        )
    )
    spark = users.sparkSession
    bands = spark.createDataFrame([(b[0], i) for i, b in enumerate(AGE_BANDS)], "band string, pos int")
    return (
        F.broadcast(bands)
        .join(stats, "band", "left")
        .select(
            "band",
            F.coalesce("user_count", F.lit(0)).cast("bigint").alias("user_count"),
            rounded_ratio("age_sum", "age_n", 2, "decimal(10,2)").alias("avg_age"),
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def mean_age_per_city(users: DataFrame) -> DataFrame:
    """Mean parsed age per city (NULL city included) for cities with any age."""
    return (
        with_age(users)
        .groupBy("city")
        .agg(F.avg("age_int").alias("avg_age"))
        .where(F.col("avg_age").isNotNull())
    )


def active_user_count(users: DataFrame) -> DataFrame:
    """Rows flagged active (NULL is not active)."""
    return users.agg(F.count_if(F.col("is_active") == F.lit(True)).cast("bigint").alias("active_users"))


def users_in_age_range(users: DataFrame, gt: int = 30, lt: int = 40) -> DataFrame:
    """Users with ``gt < age < lt``, youngest first; missing ages never match."""
    return (
        with_age(users)
        .where((F.col("age_int") > gt) & (F.col("age_int") < lt))
        .select("user_id", "name", F.col("age_int").alias("age"), "exported_at")
        .orderBy("age", "user_id", "exported_at")
    )


def oldest_user(users: DataFrame) -> DataFrame:
    """Name and age of the oldest user; NULL ages last, ties by user id then export time."""
    return (
        with_age(users)
        .orderBy(F.desc_nulls_last("age_int"), F.asc_nulls_last("user_id"), F.asc_nulls_last("exported_at"))
        .limit(1)
        .select("name", F.col("age_int").alias("age"))
    )


def users_by_gender_ip_prefix(users: DataFrame, gender: str = "F", prefix: str = "1") -> DataFrame:
    """Users of one gender whose IP address text starts with ``prefix`` ('1' matches '10.' and '192.')."""
    return users.where((F.col("gender") == gender) & F.col("ip_address").startswith(prefix)).select(
        "user_id", "email", "ip_address"
    )


def seeded_int(key, lo: int = 18, hi: int = 65, seed: int = 0) -> Column:
    """Repeatable uniform integer in ``[lo, hi]`` from a 64-bit hash of ``key`` and ``seed``."""
    k = F.col(key) if isinstance(key, str) else key
    return (F.lit(lo) + F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(hi - lo + 1))).cast("int")


def seeded_user_age(users: DataFrame, lo: int = 18, hi: int = 65, seed: int = 0) -> DataFrame:
    """Each user row with a repeatable random age: same user id and seed, same value."""
    return users.select("user_id", "exported_at", seeded_int("user_id", lo, hi, seed).alias("random_age"))


def latest_user_record(users: DataFrame) -> DataFrame:
    """All columns of the latest exported row per user id (a ``max`` over a packed struct, combined map-side)."""
    others = [c for c in users.columns if c not in ("user_id", "exported_at")]
    packed = F.struct(F.col("exported_at"), *[F.col(c) for c in others])
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(packed).alias("r"))
        .select("user_id", *[F.col(f"r.{c}").alias(c) for c in others], F.col("r.exported_at").alias("exported_at"))
        .select(*users.columns)
    )


def checked_users(users: DataFrame) -> DataFrame:
    """User rows with ``age_int``, ``reasons`` and ``is_valid``.

    Valid: user id present and at most 20 characters; name, surname, e-mail and phone
    present; age an integer text.
    """
    return validate(
        with_age(users),
        {
            "user_id": F.col("user_id").isNotNull() & (F.length("user_id") <= MAX_USER_ID_LENGTH),
            "name": F.col("name").isNotNull(),
            "surname": F.col("surname").isNotNull(),
            "email": F.col("email").isNotNull(),
            "phone": F.col("phone").isNotNull(),
            "age": F.col("age_int").isNotNull(),
        },
    )


def first_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """The first row per ``key`` by ``order_by`` (a ``min`` over a packed struct, combined map-side)."""
    others = [c for c in df.columns if c != key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in others])
    return (
        df.groupBy(key)
        .agg(F.min(packed).alias("r"))
        .select(key, *[F.col(f"r.{c}").alias(c) for c in order_by + others])
        .select(*df.columns)
    )


def user_dimension(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users, rejected): per user id the earliest exported valid row; invalid rows with reasons."""
    checked = checked_users(users)
    valid = checked.where("is_valid").select(
        "user_id", "name", "surname", F.col("age_int").alias("age"), "email", "phone", "card_number", "exported_at"
    )
    dim = first_per_key(valid, "user_id", ["exported_at", "name", "surname", "age", "email", "phone", "card_number"])
    rejected = checked.where("NOT is_valid").drop("age_int", "is_valid")
    return dim, rejected


def card_dimension(users: DataFrame, from_dimension: bool = False) -> DataFrame:
    """Per card number, the user whose valid row claimed it first (ties by user id).

    With ``from_dimension`` the input is already one row per user (the user dimension);
    otherwise every valid version of a user counts.
    """
    if from_dimension:
        rows = users
    else:
        rows = checked_users(users).where("is_valid")
    cards = rows.where(F.col("card_number").isNotNull()).select("card_number", "exported_at", "user_id")
    return first_per_key(cards, "card_number", ["exported_at", "user_id"]).select("card_number", "user_id")


def explode_multivalued(df: DataFrame, column: str, sep: str, keys: list[str]) -> DataFrame:
    """First normal form for a multi-valued text field: one row per trimmed value.

    Rows whose field is NULL are kept with a NULL value (``explode_outer``); empty
    pieces are dropped.
    """
    pieces = F.filter(F.transform(F.split(F.col(column), sep), lambda s: F.trim(s)), lambda s: s != "")
    return df.select(*keys, F.posexplode_outer(pieces).alias("position", "value")).select(
        *keys, F.col("position").cast("int"), "value"
    )


def linked_by_card(held: DataFrame) -> DataFrame:
    """Users connected through shared cards: ``(user_id, group_id, user_count, card_count)``.

    ``held`` has ``user_id`` and ``card_number``; rows where either is NULL or empty don't count. Each card
    links its holders to the first of them, so a card with many holders makes no more links than
    holders. ``group_id`` is the smallest user of a group; users who share no card are left out.
    """
    held = held.where("user_id != '' and card_number != ''").select("user_id", "card_number").distinct()
    first = held.groupBy("card_number").agg(F.min("user_id").alias("first"))
    edges = held.join(first, "card_number").select(F.col("first").alias("a"), F.col("user_id").alias("b"))
    groups = connected_components(edges).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    users = groups.groupBy("group_id").agg(F.count("*").alias("user_count"))
    # all holders of a card are in one group, so its first holder tells which
    cards = first.join(groups, F.col("first") == F.col("user_id")).groupBy("group_id").agg(F.count("*").alias("card_count"))
    return groups.join(users, "group_id").join(cards, "group_id").select("user_id", "group_id", "user_count", "card_count")


def user_versions(exports: DataFrame) -> DataFrame:
    """Every version of each user with the time from which and until which it was valid.

    ``exports`` holds all exported rows, in any order and with repeats. Of rows of a user exported at the same
    moment the smallest counts, NULL before values. A version begins where any field differs from the row before.
    ``valid_to`` is NULL for the newest one. A NULL ``user_id`` counts as one more user.
    """
    fields = [c for c in exports.columns if c not in ("user_id", "exported_at")]
    states = exports.groupBy("user_id", "exported_at").agg(F.min(F.struct(*fields)).alias("state"))
    in_time = Window.partitionBy("user_id").orderBy("exported_at")
    begins = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return begins.select(
        "user_id",
        F.row_number().over(in_time).cast("bigint").alias("version"),
        *[F.col(f"state.{c}").alias(c) for c in fields],
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(in_time).alias("valid_to"),
    )

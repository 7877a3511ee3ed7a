"""Which user ids belong to one person, told by email addresses that are equal or one typing error apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.operators.components import components
from keyfold.session import parts_by_length, written

SORTED = 200_000  # characters of addresses whose texts one task sorts, where the session has shuffle partitions enough


def _address(email: Column | str) -> Column:
    """The address to compare: without spaces around it, A-Z in lower case; NULL if nothing is left."""
    lower = F.translate(F.trim(email), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(lower != "", lower)


def close_addresses(addresses: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the distinct values of ``address``, which connect any two that are one typing error
    apart: a character replaced, added or left out, or two neighbours swapped.

    No two addresses are compared. Each one is put in a group for itself, for every text that is left without one of its
    characters, and for every text with two neighbours swapped. An address that has its own text's group is linked with all
    in it. In other groups, those that are equal without the character in the same place are linked with the first of them.
    The size of a group is bounded by the length of its text and by the number of characters that can stand in one place."""
    place = F.col("place")
    places = addresses.select("address", F.explode(F.sequence(F.lit(0), F.length("address"))).alias("place"))
    before, after = F.substring("address", F.lit(1), place - 1), F.substring("address", place + 2, F.length("address"))
    one, two = F.substring("address", place, F.lit(1)), F.substring("address", place + 1, F.lit(1))
    # Place 0 is the address itself. Swapping in one direction is enough: the other address is in that group as itself.
    text = F.when(place == 0, F.col("address")).otherwise(F.concat(before, two, after))
    swapped = F.when((place > 0) & (two != "") & (one > two), F.concat(before, two, one, after))
    forms = places.select("address", F.explode(F.array(
        F.struct(text.alias("text"), "place"), F.struct(swapped.alias("text"), F.lit(None).cast("int").alias("place"))
    )).alias("form")).select("address", "form.*").where("text IS NOT NULL")
    forms = forms.repartition(parts_by_length(addresses, "address", SORTED), "text")

    # Windows, as most groups have one member: aggregating before the shuffle would hold all texts and merge hardly any.
    # Both use the same order, so that the rows are sorted once.
    group = Window.partitionBy("text").orderBy("place", "address").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    forms = forms.withColumn("whole", F.max(F.when(place == 0, F.col("address"))).over(group))
    first = F.when(place.isNotNull(), F.first("address").over(Window.partitionBy("text", "place").orderBy("address")))
    return forms.select(F.coalesce("whole", first).alias("a"), F.col("address").alias("b")).where("a != b").distinct()


def person_of_each_user(emails: DataFrame) -> DataFrame:
    """Each user id with ``person_id``, the smallest user id of the same person, and how many ids that person has.

    Users are one person if close addresses connect them, directly or over others. NULL and blank addresses connect nobody."""
    rows = written(emails.where("user_id IS NOT NULL").select("user_id", _address("email").alias("address")).distinct(), "addresses")
    known = rows.where("address IS NOT NULL")
    firsts = written(known.groupBy("user_id").agg(F.min("address").alias("first")), "addresses")
    same_user = known.join(firsts, "user_id").select(F.col("first").alias("a"), F.col("address").alias("b"))
    addresses = written(known.select("address").distinct(), "addresses")
    groups = components(same_user.union(close_addresses(addresses)))
    groups = firsts.join(groups.withColumnRenamed("id", "first"), "first", "left")
    groups = written(groups.select("user_id", F.coalesce("component", "first").alias("group")), "addresses")
    people = groups.groupBy("group").agg(F.min("user_id").alias("person_id"), F.count(F.lit(1)).alias("n_users"))
    people = groups.join(written(people, "addresses"), "group").select("user_id", "person_id", "n_users")
    return rows.select("user_id").distinct().join(people, "user_id", "left").select(
        "user_id", F.coalesce("person_id", "user_id").alias("person_id"), F.coalesce("n_users", F.lit(1)).cast("long").alias("n_users")
    )

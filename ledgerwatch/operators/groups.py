"""Groups of beneficiaries linked by shared values, through chains of any length.

An account, an identity number or a duplicate registration is a hub with the beneficiaries that have it.  Each hub ties its
members to the smallest of them, so a hub with a million members gives a million links, not all their pairs.  The links then
shrink to stars: in every round, a beneficiary's neighbours are tied to its smallest one.  Each round about halves the longest
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import staged


def shared_values(registry: DataFrame, payments: DataFrame, matches: DataFrame) -> DataFrame:
    """(beneficiary_id, hub) of every account in either table, every registered identity number and every flagged pair."""

    def hubs(df: DataFrame, column: str) -> DataFrame:
        return df.select("beneficiary_id", F.concat(F.lit(f"{column} "), F.col(column)).alias("hub"))

    pairs = matches.where("is_flagged").select(
        F.explode(F.array("beneficiary_id", "matched_record_id")).alias("beneficiary_id"),
        F.concat_ws(" ", F.lit("pair"), "beneficiary_id", "matched_record_id").alias("hub"))
    accounts = hubs(registry, "bank_account_number").unionByName(hubs(payments, "bank_account_number"))
    return accounts.unionByName(hubs(registry, "cnic")).unionByName(pairs).dropna().distinct()


def _tied(links: DataFrame, key: str, member: str) -> DataFrame:
    """(member, least) for every row: the smallest member of its key.  A large key's rows are combined before the shuffle,
    and the join splits them over tasks."""
    least = links.groupBy(key).agg(F.min(member).alias("least"))
    return links.join(least, key).select(key, member, "least")


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller of two ids."""
    return pairs.toDF("a", "b").where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def linked_groups(memberships: DataFrame) -> DataFrame:
    """beneficiary_id, group_id (the group's smallest id) and n_members of everyone who shares a hub with someone else.

    `memberships` has beneficiary_id and hub; rows with a null in either link nobody.  Ids compare by code point.
    """
    rows = memberships.select("beneficiary_id", "hub").dropna()
    links = staged(_downward(_tied(rows, "hub", "beneficiary_id").select("beneficiary_id", "least")), "links")
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        # all larger neighbours of an id go to the smallest of it and its neighbours
        up = _tied(both, "a", "b").where(F.col("b") > F.col("a")).select("b", F.least("a", "least").alias("to"))
        # then an id and its smaller neighbours go to the smallest of these
        down = _tied(_downward(up), "a", "b")
        links = staged(_downward(down.select("b", "least").union(down.select("a", "least"))), "links")
    sizes = links.groupBy(F.col("b").alias("group_id")).agg((F.count("*") + 1).alias("n_members"))
    members = links.select(F.col("a").alias("beneficiary_id"), F.col("b").alias("group_id"))
    return members.join(sizes, "group_id").union(sizes.select("group_id", "group_id", "n_members")).select("beneficiary_id", "group_id", "n_members")

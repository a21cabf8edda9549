"""Groups of members that are connected by shared ties, however long the chain between them.

In each round every member follows one neighbour, the least by a hash drawn anew, and
members that met become one. That leaves a constant share of them on average, so also
long chains end after few rounds. Ties are aggregated before the shuffle, so a tie of very
many members is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, group) for every member of ``links`` (member, tie): one ``group`` value per connected group.

    ``group`` is one of the group's members. Repeated rows change nothing. A null tie
    connects nothing; rows with a null member are ignored.
    """
    links = links.where("member IS NOT NULL").select("member", "tie").distinct().checkpoint()
    groups = links.select("member", F.col("member").alias("group")).distinct()
    links = _still_shared(links.where("tie IS NOT NULL"))
    turn = 0
    while not links.isEmpty():
        turn += 1

        def least(column: str) -> F.Column:
            return F.min_by(column, F.struct(F.xxhash64(F.lit(turn), F.col(column)), F.col(column)))

        by_tie = links.groupBy("tie").agg(least("member").alias("near"))
        moved = links.join(by_tie, "tie").groupBy("member").agg(least("near").alias("to")).checkpoint()
        groups = groups.join(moved.withColumnRenamed("member", "group"), "group", "left").select(
            "member", F.coalesce("to", "group").alias("group")
        ).checkpoint()
        links = _still_shared(links.join(moved, "member").select(F.col("to").alias("member"), "tie").distinct())
    return groups


def _still_shared(links: DataFrame) -> DataFrame:
    """The links whose tie still has several members."""
    shared = links.groupBy("tie").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low < high")
    return links.join(shared.select("tie"), "tie", "left_semi").checkpoint()

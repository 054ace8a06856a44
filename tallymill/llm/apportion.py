"""Sainte-Laguë apportionment for any number of houses and parties, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    try_divide,
)

from tallymill.functions.expressions import coalesce_zero
from tallymill.operators.counting import count_by
from tallymill.operators.joins import Salting
from tallymill.operators.ranking import number_rows
from tallymill.sources.scratch import materialize


def sainte_lague(claims: DataFrame) -> DataFrame:
    """``claims``, which have ``house, house_size, party, votes``, with each party's ``seats``.

    A house's seats go to the highest of the quotients ``votes / 1``, ``votes / 3``, ``votes / 5`` and
    so on, ties to the smaller party. A house without votes stays empty.

    Rounding every share of a slightly smaller house gives seats that are certain, and of a slightly
    larger one all that are possible. Only the quotients in between, about one per party, are ranked,
    so the work does not depend on the number of seats.
    """
    claims = materialize(claims)
    salting = Salting.measure(claims, ["house"])

    def with_totals(parties: DataFrame, *totals: Column) -> DataFrame:
        houses = salting.replicate(parties.groupBy("house").agg(*totals))
        return salting.scatter(parties).join(houses, salting.keys).drop("_salt")

    share = coalesce(try_divide("votes", "total"), lit(0.0))
    smaller = expr("greatest(house_size - margin, 0)")
    larger = expr("house_size + margin")
    bounds = with_totals(
        claims, F.sum("votes").alias("total"), (count("*") / 2 + 1).alias("margin")
    ).withColumns(
        {
            "certain": floor(share * smaller + 0.5),
            "possible": floor(share * larger + 0.5),
        }
    )
    bounds = materialize(bounds)
    quotients = (
        with_totals(bounds, expr("max(house_size) - sum(certain) AS open_seats"))
        .filter("possible > certain")
        .withColumn("seat", explode(sequence(col("certain") + 1, "possible")))
        .selectExpr(
            "house", "party", "open_seats", "votes / (2 * seat - 1) AS quotient"
        )
    )
    won = number_rows(quotients, [desc("quotient"), "party"], ["house"]).filter(
        "row_no <= open_seats"
    )
    seated = bounds.join(
        count_by(won, "house", "party", name="won"), ["house", "party"], "left"
    )
    return seated.select(
        *claims.columns, (col("certain") + coalesce_zero("won")).alias("seats")
    )

"""Deciding which single sale every payout line pays.

A line can match several sales, and several lines can match one sale's installment.  All pairs have one common ranking,
so there is one fair outcome: no line and installment would both rather have each other.  It is found by offers and
refusals.  Lines and sales that share a match key (a unique number, or an auth code on one day) form a group, and a sale
is in two groups, one for each of its codes.  Every group settles its own lines and offers each installment its best one;
an installment with offers from two groups refuses the lower-ranked, and a refused group settles again, knowing what it has to
beat there.  What an installment holds only ever improves, so refusals are final and few turns are needed.

Nearly all groups hold a single sale, and a grouped minimum settles them.  The others are settled in one task per group,
without forming their pairs.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.operators.dims import left_join_skipping_nulls
from cardrecon.operators.matching import MATCH_KEYS, payout_match_keys, sale_match_keys
from cardrecon.session import reliable_checkpoint

_NONE = -(1 << 62)  # stands for a missing date or amount
_FAR = 1 << 62  # difference to a missing date or amount
_OFFER = ["by_auth_code", "days", "difference", "sale_id", "settlement_id"]  # in the order of ranking
_BAR = "array<struct<installment_no: int, by_auth_code: boolean, days: long, difference: long, settlement_id: long>>"
_OFFER_SCHEMA = "match_group string, installment_no int, by_auth_code boolean, days long, difference long, sale_id long, settlement_id long"


def _group() -> Column:
    """One text for the match key; null if a part of it is missing."""
    kind, tag, key, date, amount = MATCH_KEYS
    return F.concat(kind, F.lit(" "), tag, F.lit(" "), F.col(date).cast("string"), F.lit(" "), F.col(amount).cast("string"), F.lit(" "), key)


def _day(date: str) -> Column:
    return F.coalesce(F.unix_date(date).cast("long"), F.lit(_NONE))


def _apart(a: str, b: str) -> Column:
    return F.when((F.col(a) == _NONE) | (F.col(b) == _NONE), F.lit(_FAR)).otherwise(F.abs(F.col(a) - F.col(b)))


def _ranked(sales: dict[int, dict[int, list[int]]], day: int, amount: int) -> Iterator[tuple[int, int, int]]:
    """(days, difference, sale_id) of a group's sales as a line ranks them, found outwards from its own amount on each day."""
    apart = lambda a, b: _FAR if _NONE in (a, b) else abs(a - b)

    def walk(days: int, by_amount: dict[int, list[int]], amounts: list[int]) -> Iterator[tuple[int, int, int]]:
        return ((days, apart(value, amount), sale) for value in amounts for sale in by_amount[value])

    parts = []
    for sale_day, by_amount in sales.items():
        days, values = apart(sale_day, day), list(by_amount)  # in order, a missing amount first
        if amount == _NONE:
            parts.append(iter(sorted((days, _FAR, sale) for own in by_amount.values() for sale in own)))
            continue
        at, known = bisect_left(values, amount), int(values[0] == _NONE)
        parts += [walk(days, by_amount, part) for part in (values[at:], values[known:at][::-1], values[:known])]
    return heapq.merge(*parts)


def _settle(rows: pa.Table) -> pa.Table:
    """The best line for each installment of a group's sales: always take the highest-ranked pair that is left.

    Lines with equal date and amount rank alike but for their ids, so they queue up behind one entry.  What a sale refuses
    to one line it refuses to all later ones of the queue, so each queue goes through its sales once.
    """
    group, out = rows["match_group"][0].as_py(), []
    by_auth_code = group.split(" ")[1] == "A"
    lines, sales, bars = {}, {}, {}
    for day, amount, line, number, sale, held in zip(*(rows[c].to_pylist() for c in ("day", "amount", "settlement_id", "installment_no", "sale_id", "held"))):
        if line != _NONE:
            lines.setdefault(number, {}).setdefault((day, amount), []).append(line)
            continue
        sales.setdefault(day, {}).setdefault(amount, []).append(sale)
        for b in held:
            bars[b["installment_no"], sale] = (b["by_auth_code"], b["days"], b["difference"], b["settlement_id"])
    sales = {day: {amount: sorted(by_amount[amount]) for amount in sorted(by_amount)} for day, by_amount in sales.items()}
    n_sales = len({sale for by_amount in sales.values() for own in by_amount.values() for sale in own})

    for number, queues in lines.items():
        taken, heads = set(), {}
        for own in queues.values():
            own.sort(reverse=True)
        ranked = {alike: _ranked(sales, *alike) for alike in queues}

        def best(alike: tuple[int, int]) -> tuple | None:
            if not queues[alike] or len(taken) == n_sales:
                return None
            line, head = queues[alike][-1], heads.get(alike) or next(ranked[alike], None)
            while head and (head[2] in taken or (number, head[2]) in bars and (by_auth_code, *head[:2], line) >= bars[number, head[2]]):
                head = next(ranked[alike], None)
            heads[alike] = head
            return head and (*head, line, alike)

        waiting = [b for b in map(best, queues) if b]
        heapq.heapify(waiting)
        while waiting:
            days, difference, sale, line, alike = heapq.heappop(waiting)
            if sale not in taken:
                out.append((group, number, by_auth_code, days, difference, sale, line))
                taken.add(sale)
                queues[alike].pop()
            again = best(alike)
            if again:
                heapq.heappush(waiting, again)
    types = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "long": pa.int64()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in _OFFER_SCHEMA.split(", "))])
    return pa.Table.from_pylist([dict(zip(schema.names, offer)) for offer in out], schema)


def _settled_groups(lines: DataFrame, sales: DataFrame, held: DataFrame) -> DataFrame:
    """Offers of the groups that ``lines`` are in; they must beat what installments hold from other groups."""
    bars = held.groupBy("match_group", "sale_id").agg(F.collect_list(F.struct("installment_no", "by_auth_code", "days", "difference", "settlement_id")).alias("held"))
    own_sales = (sales.join(lines.select("match_group").distinct(), "match_group", "left_semi").join(bars, ["match_group", "sale_id"], "left")
                 .withColumn("held", F.coalesce(F.col("held").cast(_BAR), F.array().cast(_BAR))))
    none = F.lit(_NONE).cast("long")
    rows = (lines.select("match_group", "day", "amount", "settlement_id", "installment_no", none.alias("sale_id"), F.array().cast(_BAR).alias("held"))
            .unionByName(own_sales.withColumn("settlement_id", none).withColumn("installment_no", F.lit(0))))
    return reliable_checkpoint(rows.groupBy("match_group").applyInArrow(_settle, _OFFER_SCHEMA))


def assign_payouts(payouts: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per payout line with the sale that it pays, or none, and how many sales it matches.

    Lines match sales by unique number or, guarded, by auth code.  Every installment of a sale takes one line at most; a line
    without an installment number pays the first.  Pairs rank by kind of match (unique number first), days between the sale dates,
    difference between the line's amount and the sale's share for one installment, sale_id and settlement_id; missing values
    rank last.  Rows repeated whole count once, and a sale_id with several rows ranks by the best of them.
    """
    share = F.call_function("div", F.col("s_amount_minor"), F.greatest(F.coalesce("s_installments", F.lit(1)), F.lit(1)))
    sales = (sale_match_keys(sales.select("sale_id", "kind", "sale_date", "amount_minor", "installments", "unique_no", "auth_code").distinct(), "fallback_guarded",
                             ("sale_id", "sale_date", "amount_minor", "installments"))
             .select(_group().alias("match_group"), F.col("s_sale_id").alias("sale_id"), _day("s_sale_date").alias("day"),
                     F.coalesce(share.cast("long"), F.lit(_NONE)).alias("amount")).distinct())
    lines = (payout_match_keys(payouts, "fallback_guarded")
             .select("settlement_id", "kind", F.coalesce("installment_no", F.lit(1)).alias("installment_no"), "amount_minor", _group().alias("match_group"),
                     _day("sale_date").alias("day"), F.coalesce("amount_minor", F.lit(_NONE)).alias("amount")).distinct())
    found = sales.groupBy("match_group").agg(F.count_distinct("sale_id").alias("candidates"))
    lines = reliable_checkpoint(left_join_skipping_nulls(lines, found, ["match_group"]).withColumn("candidates", F.coalesce("candidates", F.lit(0))))

    rank = F.struct(F.substring_index(F.substring_index("match_group", " ", 2), " ", -1).eqNullSafe("A").alias("by_auth_code"), _apart("day", "s_day").alias("days"),
                    _apart("amount", "s_amount").alias("difference"), "sale_id", "settlement_id")
    only = sales.select("match_group", "sale_id", F.col("day").alias("s_day"), F.col("amount").alias("s_amount"))
    offers = reliable_checkpoint(lines.where("candidates = 1").join(only, "match_group").groupBy("match_group", "installment_no")
                                 .agg(F.min(rank).alias("offer")).select("match_group", "installment_no", "offer.*"))
    # Only sales of groups with several can be refused an offer that leads to another; all others are decided at once.
    contested = reliable_checkpoint(lines.where("candidates > 1"))
    sales = reliable_checkpoint(sales.join(contested.select("match_group").distinct(), "match_group", "left_semi"))
    decided = offers.join(sales.select("sale_id").distinct(), "sale_id", "left_anti").groupBy("sale_id", "installment_no").agg(F.min(F.struct(*_OFFER)).alias("best"))
    offers = reliable_checkpoint(offers.join(sales.select("sale_id").distinct(), "sale_id", "left_semi").select(*offers.columns))
    held = payouts.sparkSession.createDataFrame([], _OFFER_SCHEMA)
    turn = _settled_groups(contested, sales, held)
    while True:
        offers = offers.unionByName(turn)
        best = offers.groupBy("sale_id", "installment_no").agg(F.min(F.struct(*_OFFER)).alias("best"))
        judged = reliable_checkpoint(offers.join(best, ["sale_id", "installment_no"]).withColumn("taken", F.struct(*_OFFER) == F.col("best")))
        lost = judged.where("not taken").join(contested.select("match_group").distinct(), "match_group", "left_semi")
        again = lost.select("match_group").distinct()
        if again.isEmpty():
            break
        bars = lost.select("match_group", "installment_no", "best.*").unionByName(held).groupBy("match_group", "installment_no", "sale_id")
        held = reliable_checkpoint(bars.agg(F.min(F.struct(*_OFFER)).alias("best")).select("match_group", "installment_no", "best.*"))
        offers = judged.drop("taken", "best").join(again, "match_group", "left_anti")
        turn = _settled_groups(contested.join(again, "match_group", "left_semi"), sales, held)
    pays = judged.where("taken").select("settlement_id", "sale_id").unionByName(decided.select("best.settlement_id", "sale_id"))
    return lines.join(pays, "settlement_id", "left").select("settlement_id", "kind", "installment_no", "amount_minor", "sale_id", "candidates")

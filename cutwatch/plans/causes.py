"""What lies behind the cuts: transfers that would help, products cut together, shifts and what drove them."""

from __future__ import annotations

import os
from datetime import date
from functools import reduce
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutwatch.functions.money import line_value
from cutwatch.functions.text import normalized_description
from cutwatch.operators.kpi import TOTAL
from cutwatch.operators.periods import next_month_start
from cutwatch.operators.products import free_stock
from cutwatch.plans.history import SPAN_FIRST, SPAN_LAST, backfill_kpi_frame
from cutwatch.plans.reports import DEFAULT_REPORT_DATE, product_summary_month
from cutwatch.session import job_dir
from cutwatch.sources.schemas import SUM_QTY
from cutwatch.sources.tables import Tables, in_range, stored, ts_lit

MOST_EDITS = 2


def transfer_plan(needs: DataFrame, free: DataFrame) -> DataFrame:
    """Who sends what: ``needs`` (product_id, branch_id, cut_qty, cut_value) with covered_qty, short_qty and transfers.

    ``free`` (product_id, branch_id, free_qty) is what each branch can give,
    to others only. Of a product, the need with the largest cut value gets all
    it can, then the next. Two needs together can draw on all branches, so a
    need is bounded by what the other branches have and by what is left.

    For the plan, lay the donors' stocks end to end on a circle, and the covered
    needs in the same order of branches. Turned so far that each need begins
    where its own branch's stock has ended, no need overlaps its own branch,
    and the overlaps are the transfers.
    """
    zero = F.lit(0).cast(SUM_QTY)
    both = needs.join(free, ["product_id", "branch_id"], "full").withColumn("free_qty", F.coalesce("free_qty", zero))
    product, ranked = Window.partitionBy("product_id"), Window.partitionBy("product_id").orderBy(F.col("cut_value").desc_nulls_last(), "branch_id")
    both = both.withColumn("free_total", F.sum("free_qty").over(product).cast(SUM_QTY))
    both = both.withColumn("most", F.coalesce(F.least("cut_qty", F.col("free_total") - F.col("free_qty")), zero).cast(SUM_QTY))
    so_far = F.sum("most").over(ranked.rowsBetween(Window.unboundedPreceding, 0)).cast(SUM_QTY)
    both = both.withColumn("so_far", so_far)
    covered = F.least("so_far", "free_total") - F.least(F.col("so_far") - F.col("most"), F.col("free_total"))
    both = both.withColumn("covered_qty", covered.cast(SUM_QTY))

    in_order = Window.partitionBy("product_id").orderBy("branch_id").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("free_end", F.sum("free_qty").over(in_order).cast(SUM_QTY))
    both = both.withColumn("need_start", (F.sum("covered_qty").over(in_order) - F.col("covered_qty")).cast(SUM_QTY))
    both = both.withColumn("start", F.col("need_start") + F.max(F.col("free_end") - F.col("need_start")).over(product))
    total = F.col("free_total")
    start = F.when(total > 0, F.col("start") % total).otherwise(zero)
    placed = both.where("covered_qty > 0").select("product_id", "branch_id", total.alias("total"), start.alias("low"), (start + F.col("covered_qty")).alias("high"))
    # A need that passes the end of the circle goes on at its beginning.
    turns = [F.struct((F.col("low") - shift).alias("low"), (F.col("high") - shift).alias("high")) for shift in (zero, F.col("total"))]
    placed = placed.select("product_id", "branch_id", F.inline(F.array(*turns)))
    donors = both.where("free_qty > 0").select("product_id", F.col("branch_id").alias("donor_branch_id"), (F.col("free_end") - F.col("free_qty")).alias("from"), F.col("free_end").alias("to"))
    overlap = (F.least("high", "to") - F.greatest("low", "from")).cast(SUM_QTY)
    sent = placed.join(donors, "product_id").withColumn("qty", overlap).where("qty > 0")
    sent = sent.groupBy("product_id", "branch_id", "donor_branch_id").agg(F.sum("qty").cast(SUM_QTY).alias("qty"))
    sent = sent.groupBy("product_id", "branch_id").agg(F.array_sort(F.collect_list(F.struct("donor_branch_id", "qty"))).alias("transfers"))
    none = F.array().cast(f"array<struct<donor_branch_id: string, qty: {SUM_QTY.simpleString()}>>")
    found = both.where(F.col("cut_qty").isNotNull()).join(sent, ["product_id", "branch_id"], "left")
    short = (F.col("cut_qty") - F.col("covered_qty")).cast(SUM_QTY).alias("short_qty")
    return found.select("branch_id", "product_id", "cut_qty", "covered_qty", short, F.coalesce("transfers", none).alias("transfers"))


def stock_transfer_plan(spark: SparkSession, sf_dir: str, report_date: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Which branches send free stock to cover the report month's cuts, giving out each unit once.

    One row for each branch and product cut: cut_qty, covered_qty, short_qty,
    and transfers, the donors with what each sends. See :func:`transfer_plan`.
    """
    needs = product_summary_month(spark, sf_dir, report_date).where("cut_qty > 0").select("product_id", "branch_id", "cut_qty", "cut_value")
    free = Tables(spark, sf_dir).stock.select("product_id", "branch_id", F.greatest(free_stock(), F.lit(0)).cast(SUM_QTY).alias("free_qty"))
    return transfer_plan(needs, free.join(needs.select("product_id").distinct(), "product_id", "left_semi").distinct())


def frequent_sets(folder: str, entries: DataFrame, least: int) -> DataFrame:
    """Sets of items that at least ``least`` baskets hold: rows (items ascending, baskets).

    ``entries`` are distinct rows (basket, item); what is kept between the steps goes to ``folder``. The sets grow by one item at a
    time. Two frequent sets of a basket that differ only in their last item make
    one of the next size, so a set is tried only if both are frequent. Baskets
    and sets meet in joins and sums, which Spark spreads and spills; no task and
    no driver holds all sets or all baskets.
    """
    none = F.array().cast("array<long>")
    held, found, size = entries.select("basket", none.alias("start"), F.col("item").alias("last")), [], 1
    while True:
        counts = held.groupBy("start", "last").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least)
        counts = stored(counts, os.path.join(folder, f"sets_{size}"))
        found.append(counts.select(F.concat("start", F.array("last")).alias("items"), "baskets"))
        if counts.isEmpty():
            return reduce(DataFrame.unionByName, found)
        held = held.join(counts.select("start", "last"), ["start", "last"], "left_semi").select("basket", "start", "last")
        held = stored(held, os.path.join(folder, f"held_{size}"))
        other = held.withColumnRenamed("last", "next")
        pairs = held.join(other, ["basket", "start"]).where("last < next")
        held, size = pairs.select("basket", F.concat("start", F.array("last")).alias("start"), F.col("next").alias("last")), size + 1


def products_cut_together(spark: SparkSession, sf_dir: str, least_orders: int = 20) -> DataFrame:
    """Sets of two or more products that at least ``least_orders`` orders have cut lines of.

    Columns: product_ids (ascending), orders, and lift, how many times as many
    orders that is as if the products were cut independently.
    """
    folder = job_dir(spark, "products_cut_together")
    cuts = Tables(spark, sf_dir).cuts.where(F.col("order_id").isNotNull() & (F.col("qty") > 0))
    entries = stored(cuts.select(F.col("order_id").alias("basket"), F.col("product_id").alias("item")).distinct(), os.path.join(folder, "entries"))
    total = entries.select("basket").distinct().count()
    found = frequent_sets(folder, entries, least_orders)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("baskets").alias("own"))
    sets = found.where(F.size("items") > 1).select(F.col("items").alias("product_ids"), F.col("baskets").alias("orders"))
    members = sets.select("product_ids", "orders", F.explode("product_ids").alias("item")).join(single, "item")
    owns = members.groupBy("product_ids", "orders").agg(F.array_sort(F.collect_list("own")).alias("owns"))
    expected = F.aggregate("owns", F.lit(float(total)), lambda product, own: product * own / total)
    return owns.select("product_ids", "orders", (F.col("orders") / expected).alias("lift"))


def segments(rates: np.ndarray, least: int) -> list[int]:
    """Starts of the segments, of ``least`` rates or more, that divide ``rates`` at the least cost.

    The cost is the squared distance to each segment's mean, and for each
    segment twice log(n) times half the mean squared step from rate to rate.
    Ties go to fewer segments. A start that another one beats by more than it
    could win back is not tried again.
    """
    n = len(rates)
    if n < 2 * least:
        return [0]
    centred = rates - rates.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    penalty = 2 * log(n) * np.mean(np.diff(rates) ** 2) / 2
    tie = 1e-12 * max(squares[-1], np.finfo(float).tiny)
    best, pieces, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0
    starts, beaten = [0], {}
    for end in range(least, n + 1):
        if end - least >= least:
            starts.append(end - least)
        starts = [start for start in starts if beaten.get(start, end + 1) > end]
        at = np.array(starts)
        kept = best[at] + squares[end] - squares[at] - (sums[end] - sums[at]) ** 2 / (end - at)
        cost = kept + penalty
        near = np.flatnonzero(cost <= cost.min() + tie)
        choice = near[np.argmin(pieces[at[near]])]
        best[end], pieces[end], before[end] = cost[choice], pieces[at[choice]] + 1, at[choice]
        for start in at[kept > best[end] + tie].tolist():
            # From here on ``end`` is the better start, once a segment from it is long enough.
            beaten.setdefault(start, end + least)
    found, end = [], n
    while end:
        end = int(before[end])
        found.append(end)
    return found[::-1]


def lasting_rate_shifts(spark: SparkSession, sf_dir: str, least_days: int = 14, first: date = SPAN_FIRST, last: date = SPAN_LAST) -> DataFrame:
    """Periods in which a branch's daily cut rate kept to one level, and the shift from the period before.

    Columns: branch_id, start_date, end_date, days (rates in the period),
    mean_rate, shift (null for a branch's first period).
    """
    daily = backfill_kpi_frame(spark, sf_dir, first, last).where((F.col("branch_id") != TOTAL) & (F.col("revenue") > 0))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cut_date")
        rates, starts = rows["rate_pct"].to_numpy(), segments(rows["rate_pct"].to_numpy(), least_days)
        ends = [*starts[1:], len(rates)]
        means = [rates[start:end].mean() for start, end in zip(starts, ends)]
        dates = rows["cut_date"].to_numpy()
        return pd.DataFrame(
            {
                "branch_id": rows["branch_id"].iloc[0],
                "start_date": dates[starts],
                "end_date": dates[np.array(ends) - 1],
                "days": np.subtract(ends, starts),
                "mean_rate": means,
                "shift": [None, *np.diff(means)],
            }
        )

    # A branch has at most one rate for each calendar day.
    schema = "branch_id string, start_date date, end_date date, days long, mean_rate double, shift double"
    return daily.select("branch_id", "cut_date", "rate_pct").groupBy("branch_id").applyInPandas(periods, schema)


def rate_change_drivers(spark: SparkSession, sf_dir: str, month: date = date(2026, 3, 1), least_share: float = 0.1) -> DataFrame:
    """Combinations of branch, product, rep and order status behind the change of the cut rate from the month before.

    Columns: level (the fixed ones, comma-joined), branch_id, product_id,
    rep_id, status, contribution (in points of the overall rate), share (of the
    whole change). Only absolute shares of at least ``least_share`` are listed.
    """
    t = Tables(spark, sf_dir)
    month = month.replace(day=1)
    before = (month - pd.Timedelta(days=1)).replace(day=1)
    is_now = F.col("ts") >= ts_lit(month)
    billed = in_range(t.billing, before, next_month_start(month)).where(F.col("branch_id").isNotNull())
    now, then = billed.agg(F.sum(F.when(is_now, F.col("amount"))), F.sum(F.when(~is_now, F.col("amount")))).first()
    names = ["branch_id", "product_id", "rep_id", "status"]
    lines = in_range(t.cuts, before, next_month_start(month)).where(F.col("branch_id").isNotNull())
    orders = lines.groupBy("branch_id", "product_id", "order_id").agg(
        F.sum(F.when(is_now, line_value())).alias("now"), F.sum(F.when(~is_now, line_value())).alias("then")
    )
    headers = t.order_headers.select("order_id", "branch_id", "rep_id", "status")
    base = orders.join(headers, ["order_id", "branch_id"], "left").groupBy(*names).agg(F.sum("now").alias("now"), F.sum("then").alias("then"))

    def points(column: str, revenue) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("double") * 100 / F.lit(float(revenue or 1))

    change = points("now", now) - points("then", then)
    whole = base.agg(change.alias("whole")).first()["whole"] if now and then else 0
    cube = base.cube(*names).agg(F.grouping_id().alias("open"), change.alias("contribution"))
    fixed = [F.when(F.col("open").bitwiseAND(8 >> k) == 0, F.lit(name)) for k, name in enumerate(names)]
    found = cube.where("open < 15").select(F.concat_ws(",", *fixed).alias("level"), *names, "contribution")
    if not whole:
        return found.withColumn("share", F.lit(0.0)).limit(0)
    return found.withColumn("share", F.col("contribution") / F.lit(whole)).where(F.abs("share") >= least_share)


def segment(text: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Part ``part`` of the three that a text of ``length`` is cut into, taken from ``text`` with its start shifted."""
    parts = MOST_EDITS + 1
    start = F.floor(length * part / parts).cast("int")
    return F.substring(text, start + 1 + shift, F.floor(length * (part + 1) / parts).cast("int") - start)


def misspelt_descriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of different product descriptions that at most two edited characters tell apart.

    Two edits leave one of three parts of the shorter text whole, and in the
    longer text it has moved by no more than the edits allow. So texts meet
    through equal parts, and only those pairs are compared. Case, white space
    and the encoding of accents don't count.

    Columns: text_a, text_b, edits, product_ids_a, product_ids_b, same_numbers.
    """
    products = Tables(spark, sf_dir).products.select("product_id", normalized_description("description").alias("text"))
    texts = products.where("text <> ''").groupBy("text").agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))
    text, length = F.col("text"), F.length("text")
    key = lambda size, part, piece: F.struct(size.alias("length"), F.lit(part).alias("part"), piece.alias("piece"))
    whole = [key(length, part, segment(text, length, part)) for part in range(MOST_EDITS + 1)]
    moved = []
    for longer in range(MOST_EDITS + 1):
        for part in range(MOST_EDITS + 1):
            # Edits before the part move it, those after it make up for the difference in length.
            low, high = max(-part, longer - (MOST_EDITS - part)), min(part, longer + MOST_EDITS - part)
            moved += [key(length - longer, part, segment(text, length - longer, part, shift)) for shift in range(low, high + 1)]
    shorter = texts.select(text.alias("one"), F.inline(F.array(*whole)))
    longer = texts.select(text.alias("other"), F.inline(F.array(*moved)))
    met = shorter.join(longer, ["length", "part", "piece"]).where((F.length("one") < F.length("other")) | (F.col("one") < F.col("other")))
    pairs = met.select(F.least("one", "other").alias("text_a"), F.greatest("one", "other").alias("text_b")).distinct()
    pairs = pairs.withColumn("edits", F.levenshtein("text_a", "text_b", MOST_EDITS)).where("edits > 0")
    of = lambda side: texts.select(text.alias(f"text_{side}"), F.col("product_ids").alias(f"product_ids_{side}"))
    digits = lambda column: F.regexp_replace(column, "[^0-9]", "")
    found = pairs.join(of("a"), "text_a").join(of("b"), "text_b").withColumn("same_numbers", digits("text_a") == digits("text_b"))
    return found.select("text_a", "text_b", "edits", "product_ids_a", "product_ids_b", "same_numbers")

"""Distinct counts, transfers, item sets, shifts, drivers and misspelt texts against plain versions."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations
from math import log, prod

import numpy as np
import pytest
from compare import diff
from pyspark.sql import functions as F
from tables import write_tables

from cutwatch.plans import causes, distinct
from cutwatch.plans.oracle import reference_sql
from cutwatch.sources.tables import Tables


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rolling_orders_equal_counting_each_window(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    problems = diff(distinct.rolling_distinct_cut_orders(spark, folder), folder, reference_sql()["rolling_distinct_cut_orders"])
    assert not problems, "\n".join(problems)


def test_drivers_equal_a_full_cube(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = causes.rate_change_drivers(spark, folder)
    found = found.withColumn("contribution", F.round("contribution", 12)).withColumn("share", F.round("share", 9))
    problems = diff(found, folder, reference_sql()["rate_change_drivers"])
    assert not problems, "\n".join(problems)


def test_sketches_estimate_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    seen = defaultdict(set)
    rows = Tables(spark, folder).cuts.where("branch_id is not null").select(F.date_format("ts", "yyyy-MM").alias("m"), "branch_id", "order_id", "product_id")
    for row in rows.distinct().collect():
        for measure, value in (("orders", row["order_id"]), ("products", row["product_id"])):
            seen[row["m"], row["branch_id"], measure] |= {value} - {None}
    found = distinct.reusable_distinct_counts(spark, folder).collect()
    assert len({(r["month"], r["branch_id"], r["measure"]) for r in found}) == len(found) > 150
    for r in found:
        year, month = map(int, r["month"].split("-"))
        before = f"{year - (month == 1)}-{(month - 2) % 12 + 1:02}"
        a, b = (seen.get((m, r["branch_id"], r["measure"]), set()) for m in (r["month"], before))
        exact = {"est_now": a, "est_before": b, "est_both": a & b, "est_either": a | b}
        assert all(abs(r[name] - len(values)) <= 0.05 * len(a | b) for name, values in exact.items())


def most_covered(cut: dict, free: dict) -> int:
    """Units that donors can send to the given needs at most, by the least cut between them."""
    sets = [chosen for size in range(len(cut) + 1) for chosen in combinations(cut, size)]
    reach = lambda chosen: sum(qty for donor, qty in free.items() if any(donor != need for need in chosen))
    return min(sum(cut.values()) - sum(cut[need] for need in chosen) + reach(chosen) for chosen in sets)


def test_transfers_cover_as_much_as_possible_in_order_of_value(spark):
    draw, needs, free = random.Random(14), [], []
    for product in range(150):
        for branch in "12345":
            if draw.random() < 0.7:
                needs.append((product, branch, Decimal(draw.randrange(1, 12)), Decimal(draw.randrange(5))))
            if draw.random() < 0.7:
                free.append((product, branch, Decimal(draw.choice([0, 1, 4, 9, 20]))))
    amount = "decimal(24,3)"
    plan = causes.transfer_plan(
        spark.createDataFrame(needs, f"product_id long, branch_id string, cut_qty {amount}, cut_value {amount}"),
        spark.createDataFrame(free, f"product_id long, branch_id string, free_qty {amount}"),
    ).collect()
    assert len(plan) == len(needs)
    found = {(row["product_id"], row["branch_id"]): row for row in plan}
    for product in range(150):
        stock = {branch: qty for each, branch, qty in free if each == product}
        ranked = sorted((-value, branch, qty) for each, branch, qty, value in needs if each == product)
        given, before = defaultdict(int), 0
        for k in range(len(ranked)):
            most = most_covered({branch: qty for _, branch, qty in ranked[: k + 1]}, stock)
            row = found[product, ranked[k][1]]
            assert row["covered_qty"] == most - before and row["short_qty"] == row["cut_qty"] - row["covered_qty"]
            assert sum(t["qty"] for t in row["transfers"]) == row["covered_qty"]
            assert all(t["donor_branch_id"] != row["branch_id"] and t["qty"] > 0 for t in row["transfers"])
            for transfer in row["transfers"]:
                given[transfer["donor_branch_id"]] += transfer["qty"]
            before = most
        assert all(qty <= stock[branch] for branch, qty in given.items())


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Orders with a few products each, and descriptions that differ little; all made up."""
    draw, cuts, when = random.Random(15), [], datetime(2025, 3, 1)
    for order in range(300):
        for product in {draw.randrange(9) for _ in range(draw.choice([1, 2, 4, 7]))}:
            cuts += [(when, "1", product, order, Decimal(1), Decimal(1), when)] * draw.choice([1, 1, 2])
    cuts += [(when, "1", 1, None, Decimal(1), Decimal(1), when), (when, "1", 2, 5, Decimal(-1), Decimal(1), when)]
    letters, names = "ABÇ 12", ["", " ", None, "A", "AB", "ABC", "café  com leite 500g", "CAFÉ COM LEITE 500G", "CAFÉ COM LEITE 250G"]
    for _ in range(60):
        text = "".join(draw.choice(letters) for _ in range(draw.choice([2, 5, 8, 13, 30])))
        names.append(text)
        for _ in range(3):
            for _ in range(draw.choice([1, 2, 3])):
                at = draw.randrange(len(text) + 1)
                text = text[:at] + draw.choice(["", "A", "1"]) + text[at + draw.choice([0, 1]) :]
            names.append(text)
    return write_tables(spark, str(tmp_path_factory.mktemp("made_up")), {"cuts": cuts, "products": list(enumerate(names))})


def test_item_sets_equal_counting_all_subsets(spark, made_up):
    baskets = defaultdict(set)
    for row in Tables(spark, made_up).cuts.where("order_id is not null and qty > 0").collect():
        baskets[row["order_id"]].add(row["product_id"])
    counts = defaultdict(int)
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            for chosen in combinations(sorted(items), size):
                counts[chosen] += 1
    n = len(baskets)
    expected = {k: (v, v * n ** (len(k) - 1) / prod(counts[(item,)] for item in k)) for k, v in counts.items() if len(k) > 1 and v >= 20}
    found = {tuple(r["product_ids"]): (r["orders"], r["lift"]) for r in causes.products_cut_together(spark, made_up).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_item_sets_are_joined_and_summed_by_spark(spark, made_up):
    """So that they can spill; trees of item sets built outside of it have to fit in memory."""
    plan = causes.products_cut_together(spark, made_up)._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "ExternalRDD" not in plan and "LogicalRDD" not in plan


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_pairs_equal_comparing_all(spark, made_up):
    from cutwatch.functions.text import normalized_description

    texts = {r[0] for r in Tables(spark, made_up).products.select(normalized_description("description")).collect()} - {None, ""}
    expected = {(a, b): edits(a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) < 3 and edits(a, b) < 3}
    found = causes.misspelt_descriptions(spark, made_up).collect()
    assert {(r["text_a"], r["text_b"]): r["edits"] for r in found} == expected and len(found) == len(expected) > 50
    coffee = next(r for r in found if r["text_b"] == "CAFÉ COM LEITE 500G")
    assert (coffee["product_ids_b"], coffee["same_numbers"]) == ([6, 7], False)


def unpruned(rates: np.ndarray, least: int) -> list[int]:
    """The same division by trying every start."""
    n, penalty = len(rates), log(len(rates)) * np.mean(np.diff(rates) ** 2)
    best = {0: (0.0, 0, [])}
    for end in range(least, n + 1):
        tried = [
            (best[start][0] + ((rates[start:end] - rates[start:end].mean()) ** 2).sum() + penalty, best[start][1] + 1, best[start][2] + [start])
            for start in best
            if end - start >= least
        ]
        best[end] = min(tried, key=lambda each: (round(each[0], 12), each[1]))
    return best[n][2]


def test_shifts_are_found_and_pruning_changes_nothing():
    draw = np.random.default_rng(16)
    planted = np.concatenate([draw.normal(level, 0.3, size) for level, size in ((1, 60), (3, 40), (2, 90), (2.1, 30))])
    assert [round(start, -1) for start in causes.segments(planted, 14)][:3] == [0, 60, 100]
    for trial in range(40):
        rates = np.repeat(draw.normal(0, trial % 4, 12), draw.integers(3, 25, 12))
        rates = rates + draw.normal(0, 0.5, len(rates))
        assert causes.segments(rates, 7) == unpruned(rates, 7) == causes.segments(rates * 1000, 7)
    assert causes.segments(np.ones(50), 7) == [0] == causes.segments(planted[:20], 14)


def test_shifts_cover_every_rate_once(spark, data_dir):
    found = causes.lasting_rate_shifts(spark, os.path.join(data_dir, "sf0.01")).orderBy("branch_id", "start_date").collect()
    for one, other in zip(found, found[1:]):
        if one["branch_id"] == other["branch_id"]:
            assert one["end_date"] < other["start_date"] and other["shift"] == pytest.approx(other["mean_rate"] - one["mean_rate"])
        else:
            assert other["shift"] is None
    assert all(row["end_date"] - row["start_date"] >= timedelta(days=row["days"] - 1) for row in found)

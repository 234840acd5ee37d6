"""Forecast what groups of people will cost together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.operators.forest import PREDICTION
from costforest.operators.leaf_totals import LEAVES, LeafTotals, leaf_totals, with_leaves
from costforest.operators.splits import SPLIT, keyed_split
from costforest.plans.inputs import spec_of, stored_training, valid_scoring
from costforest.plans.modelling import keyed_forest
from costforest.session import materialize


def group_budgets(people: DataFrame, totals: LeafTotals, group: str, percent: float = 95) -> DataFrame:
    """``n_people``, ``expected_total`` and ``budget`` of every group of scored people with their leaves.

    People in the same leaves are counted first, so a group of any size is a
    bounded number of rows, and one running array holds its total.
    """
    kinds = materialize(people.groupBy(group, LEAVES).agg(F.count(F.lit(1)).alias("n"), F.sum(PREDICTION).alias("total")), "kinds")
    groups = kinds.groupBy(group).agg(F.sum("n").alias("n_people"), F.sum("total").alias("expected_total"))
    shared = people.sparkSession.sparkContext.broadcast(totals)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(b[group], b["n_people"], b["expected_total"], b[LEAVES], b["n"]) for b in batches)
        for (name, n, expected), members in groupby(rows, key=lambda r: r[:3]):
            budget = shared.value.budget(n, ((leaves, many) for *_, leaves, many in members), percent)
            yield pd.DataFrame({group: [name], "n_people": [n], "expected_total": [expected], "budget": [budget]})

    # Groups of about the same size follow each other, as they share the prepared transforms.
    dealt = kinds.join(groups, group).repartition(group).sortWithinPartitions("n_people", group)
    return dealt.select(group, "n_people", "expected_total", LEAVES, "n").mapInPandas(
        run, f"{group} string, n_people long, expected_total double, budget double")


def file_budget_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected total expenses of each scoring file's people, and a budget that suffices 95 times in 100."""
    spec = spec_of(spark, folder)
    model, _ = keyed_forest(spark, folder)
    train = keyed_split(stored_training(spark, folder)).filter(F.col(SPLIT) == "train")
    totals = leaf_totals(with_leaves(model, train), spec.label)
    return group_budgets(with_leaves(model, valid_scoring(spark, folder, spec)), totals, "file_path")

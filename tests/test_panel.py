"""The municipal panel and what is built on it, against plain versions on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrolens.operators.running import ranked, running_totals


def test_running_totals_over_many_partitions(spark):
    rng = random.Random(4)
    # One group holds most rows; ids make the order total.
    rows = [(rng.choice(["a"] * 8 + ["b", None]), rng.randrange(50), n) for n in range(3000)] + [("c", None, 9000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "g string, v int, id long")
        got = {r.id: (r.s_antes, r.s_total) for r in running_totals(df, ["g"], [F.col("v").desc(), F.col("id")], {"s": F.col("v")}).collect()}
        places = {r.id: r.posicao for r in ranked(df, ["g"], "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for group in {g for g, *_ in rows}:
        own = sorted((-(v or 0), i) for g, v, i in rows if g == group)
        total = 0
        for value, i in own:
            assert got[i] == (total, -sum(v for v, _ in own))
            assert places[i] == 1 + sum(v < value for v, _ in own)
            total -= value


def made_up_panel() -> list[tuple]:
    rng = random.Random(8)
    places = [(code, region, uf) for region, uf, start in (("Sul", "PR", 4100000), ("Sul", "RS", 4300000), ("Centro-Oeste", "MT", 5100000))
              for code in range(start, start + 12)]
    value = lambda top: None if rng.random() < 0.2 else rng.randrange(top) / 4
    return [(code, year, uf, region, rng.choice(["alto", "baixo", "sem_dado"]), value(900), value(90), value(50), value(100))
            for code, region, uf in places for year in (2019, 2020, 2021) if rng.random() < 0.9]

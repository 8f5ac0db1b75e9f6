"""Results do not depend on how the input is split or how many shuffle partitions are used."""

from __future__ import annotations

import math
import os
import time

import pytest

from agrolens.plans import crops, emissions, soil, weather

JOBS = [crops.crop_report_parse, crops.top_crop_municipalities, crops.crop_describe, soil.soil_carbon_change,
        emissions.soy_emission_totals, weather.station_year_climate, weather.wettest_station_days]


def _norm(rows):
    def cell(v):
        return round(v, 6) if isinstance(v, float) and not math.isnan(v) else v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_under_different_partitioning(spark, data_root, job):
    src = os.path.join(data_root, "sf0.1")
    results = []
    for shuffle, split in (("1", str(128 * 1024 * 1024)), ("7", str(64 * 1024))):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1024")
        try:
            results.append(_norm(job(spark, src).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]

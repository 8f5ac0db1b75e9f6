"""Jobs against their DuckDB reference statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from agrolens.plans import REFERENCE_SQL, crops, emissions, hourly, soil, star, weather

JOBS = {
    "daily_duplicate_report": weather.daily_duplicate_report,
    "emission_sentinel_profile": emissions.emission_sentinel_profile,
    "emission_value_counts": emissions.emission_value_counts,
    "gas_label_catalog": emissions.gas_label_catalog,
    "hourly_archive_inventory": hourly.hourly_archive_inventory,
    "rain_flag_crosstab": weather.rain_flag_crosstab,
    "soil_carbon_change": soil.soil_carbon_change,
    "station_coordinate_drift": weather.station_coordinate_drift,
    "municipality_biome_attach": soil.municipality_biome_attach,
    "soil_change_distribution": soil.soil_change_distribution,
    "soil_null_profile": soil.soil_null_profile,
    "emission_cardinality_profile": emissions.emission_cardinality_profile,
    "boundary_audit": star.boundary_audit,
    "crop_block_duplicates": crops.crop_block_duplicates,
    "hourly_ingest_errors": hourly.hourly_ingest_errors,
    "soil_expectations": soil.soil_expectations,
    "soil_carbon_year_matrix": soil.soil_carbon_year_matrix,
    "largest_carbon_losses": soil.largest_carbon_losses,
    "daily_null_profile": weather.daily_null_profile,
    "emission_constant_columns": emissions.emission_constant_columns,
    "daily_flag_value_counts": weather.daily_flag_value_counts,
}
TABLES = ["soil_carbon_wide", "emission_rows", "station_daily", "hourly_archives", "predominant_biome",
          "municipal_boundaries", "crop_report_lines", "hourly_lines"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_every_reference_has_a_job():
    assert sorted(JOBS) == sorted(REFERENCE_SQL)

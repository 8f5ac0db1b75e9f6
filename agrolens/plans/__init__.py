"""Jobs by domain.  Each public function takes (spark, source_dir) and returns a DataFrame.

Some jobs have a reference statement in DuckDB SQL beside their module
(``<job name>.sql``) that states the same result over the raw tables; the
test suite compares the two.
"""

from __future__ import annotations

from importlib import resources

REFERENCE_SQL = [
    "boundary_audit",
    "crop_block_duplicates",
    "daily_duplicate_report",
    "daily_flag_value_counts",
    "daily_null_profile",
    "emission_cardinality_profile",
    "emission_constant_columns",
    "emission_sentinel_profile",
    "emission_value_counts",
    "gas_label_catalog",
    "hourly_archive_inventory",
    "hourly_ingest_errors",
    "largest_carbon_losses",
    "municipality_biome_attach",
    "rain_flag_crosstab",
    "soil_carbon_change",
    "soil_carbon_year_matrix",
    "soil_change_distribution",
    "soil_expectations",
    "soil_null_profile",
    "station_coordinate_drift",
]


def reference_sql(name: str) -> str:
    """The DuckDB statement stating the result of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

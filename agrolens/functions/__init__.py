"""Column expressions shared by the jobs: text cleaning, numbers, codes and classes."""

from agrolens.functions.text import (
    NUMBER_PATTERN,
    classify_change,
    encode_flag,
    is_number,
    parse_date,
    parse_decimal_br,
    region_from_code,
    region_from_uf,
    slugify,
    split_name_uf,
    split_outside_quotes,
    strip_bom,
    strip_ws,
    to_number,
    unquote,
)

__all__ = [
    "NUMBER_PATTERN",
    "classify_change",
    "encode_flag",
    "is_number",
    "parse_date",
    "parse_decimal_br",
    "region_from_code",
    "region_from_uf",
    "slugify",
    "split_name_uf",
    "split_outside_quotes",
    "strip_bom",
    "strip_ws",
    "to_number",
    "unquote",
]

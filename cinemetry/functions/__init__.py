"""Column expressions: text cleaning and parsers for scraped fields."""

from cinemetry.functions.parse import (
    SITE_ROOT,
    convert_price,
    entity_id_from_url,
    first_item,
    first_non_blank,
    grouped_count,
    join_sorted_list,
    last_item,
    numeric_id_from_url,
    parse_aspect_ratio,
    parse_duration,
    parse_likes,
    parse_score,
    parse_year,
    person_id,
    price_parts,
    rating_class,
    title_id,
    title_url,
)
from cinemetry.functions.text import double_or_null, int_or_null, strip_non_ascii, strip_or_blank, strip_ws

__all__ = [
    "SITE_ROOT",
    "convert_price",
    "double_or_null",
    "entity_id_from_url",
    "first_item",
    "first_non_blank",
    "grouped_count",
    "int_or_null",
    "join_sorted_list",
    "last_item",
    "numeric_id_from_url",
    "parse_aspect_ratio",
    "parse_duration",
    "parse_likes",
    "parse_score",
    "parse_year",
    "person_id",
    "price_parts",
    "rating_class",
    "strip_non_ascii",
    "strip_or_blank",
    "strip_ws",
    "title_id",
    "title_url",
]

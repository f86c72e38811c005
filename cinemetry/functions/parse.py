"""Parsers for scraped film fields, as native column expressions.

Each function maps columns to a column, so a whole record is normalised in
one projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinemetry.functions.text import _col, double_or_null, int_or_null, strip_ws

# Site root that relative person links are prefixed with, and the page-URL
# template of the crawler (the id is zero-padded to at least 7 digits).
SITE_ROOT = "http://www.filmvault.example"
TITLE_URL_FORMAT = SITE_ROOT + "/title/tt%07d/?ref_=fn_tt_tt_1"


def rating_class(mean: str | Column) -> Column:
    """Round a mean rating to a star class, halves away from zero."""
    return F.round(_col(mean), 0).cast("int")


def title_url(imdb_id: str | Column) -> Column:
    """Page URL of a title id; the id is padded, never truncated."""
    c = _col(imdb_id)
    return F.when(c.isNotNull(), F.format_string(TITLE_URL_FORMAT, c.cast("long")))


def numeric_id_from_url(url: str | Column) -> Column:
    """Integer between the first '/tt' and the next '/' of a link.

    At least one character must follow that '/', otherwise null; leading
    zeros vanish.
    """
    digits = F.regexp_extract(_col(url), r"^(?:(?!/tt).)*/tt([^/]*)/.", 1)
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("long"))


def entity_id_from_url(url: str | Column, prefix: str) -> Column:
    """First ``prefix`` followed by 7 or more ASCII digits (all of them), else null."""
    found = F.regexp_extract(_col(url), rf"({prefix}[0-9]{{7,}})", 1)
    return F.when(found != "", found)


def person_id(url: str | Column) -> Column:
    """Person id ('nm' + 7 or more digits) of a link, else null."""
    return entity_id_from_url(url, "nm")


def title_id(url: str | Column) -> Column:
    """Title id ('tt' + 7 or more digits) of a link, else null."""
    return entity_id_from_url(url, "tt")


def parse_likes(s: str | Column) -> Column:
    """Like-count text to an integer: '43K' 43000, '812' 812, else 0.

    Null or '' give 0, as does any other form ('8.5K', '1,234', '2M', 'K').
    """
    c = _col(s)
    thousands = F.try_multiply(F.regexp_extract(c, r"^([0-9]+)K\z", 1).try_cast("int"), F.lit(1000))
    plain = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))
    return (
        F.when(c.rlike(r"^[0-9]+K\z"), F.coalesce(thousands, F.lit(0)))
        .when(c.rlike(r"^[0-9]+\z"), F.coalesce(plain, F.lit(0)))
        .otherwise(F.lit(0))
    )


def price_parts(s: str | Column) -> tuple[Column, Column, Column]:
    """Split a stripped price text into (packed text, amount, code candidate).

    packed is the text without spaces and commas; amount is all its digits
    read as one integer ('' packed gives 0, no digit gives null); the code
    candidate is packed's first three characters when the text is longer than
    three characters.
    """
    c = _col(s)
    packed = F.regexp_replace(c, "[ ,]", "")
    digits = F.regexp_replace(packed, "[^0-9]", "")
    amount = F.when(packed == "", F.lit(0).cast("long")).otherwise(
        F.when(digits != "", digits.try_cast("long"))
    )
    code = F.when(F.length(c) > 3, F.substring(packed, 1, 3))
    return packed, amount, code


def convert_price(amount: Column, rate: Column) -> Column:
    """Amount times a dollar rate, truncated toward zero; no rate keeps the amount."""
    return F.when(rate.isNull(), amount).otherwise((amount.cast("double") * rate).try_cast("long"))


def parse_duration(s: str | Column) -> Column:
    """Minutes from '2h 49min', '169 min', '1,234 min' or '2h'; '' is 0; no unit, or more minutes than an int holds, is null."""
    c = _col(s)
    before_h = F.substring_index(c, "h", 1)
    # everything after the first 'h'
    after_h = F.substr(c, F.instr(c, "h") + F.lit(1))
    hours = int_or_null(before_h)
    minutes_text = F.substring_index(strip_ws(after_h), "min", 1)
    minutes = F.when(F.instr(after_h, "min") > 0, int_or_null(minutes_text)).otherwise(F.lit(0))
    with_min = F.when(F.instr(c, "h") > 0, F.try_add(F.try_multiply(hours, F.lit(60)), minutes)).otherwise(
        int_or_null(F.substring_index(F.regexp_replace(c, ",", ""), "min", 1))
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c == "", F.lit(0))
        .when(F.instr(c, "min") > 0, with_min)
        .when(F.instr(c, "h") > 0, F.try_multiply(int_or_null(before_h), F.lit(60)))
    )


def join_sorted_list(items: str | Column, sep: str = "|") -> Column:
    """Sort a list by code point, then strip each item, then join; empty or null gives null."""
    a = _col(items)
    joined = F.array_join(F.transform(F.array_sort(a), lambda x: strip_ws(x)), sep)
    return F.when(F.size(a) > 0, joined)


def parse_aspect_ratio(s: str | Column) -> Column:
    """Number left of the first ':' (no division), else the first run of digits, commas and dots."""
    c = _col(s)
    left = F.substring_index(c, ":", 1)
    run = F.regexp_extract(c, r"([0-9,.]+)", 1)
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("double"))
        .when(F.instr(c, ":") > 0, double_or_null(left))
        .otherwise(F.when(run != "", double_or_null(run)))
    )


def first_item(items: str | Column) -> Column:
    """First list item unchanged; empty or null list gives null."""
    return F.try_element_at(_col(items), F.lit(1))


def last_item(items: str | Column) -> Column:
    """Last list item unchanged; empty or null list gives null."""
    return F.try_element_at(_col(items), F.lit(-1))


def first_non_blank(items: str | Column) -> Column:
    """First item that is non-empty after stripping, stripped; '' when none."""
    stripped = F.filter(F.transform(_col(items), lambda x: strip_ws(x)), lambda x: x != "")
    return F.coalesce(F.try_element_at(stripped, F.lit(1)), F.lit(""))


def grouped_count(s: str | Column, first_word: bool = False) -> Column:
    """Integer with thousands commas ('170,094'); optionally only the text before the first space."""
    c = _col(s)
    if first_word:
        c = F.substring_index(c, " ", 1)
    return int_or_null(F.regexp_replace(c, ",", ""))


def parse_year(s: str | Column) -> Column:
    """Year text, stripped, as an integer; anything else gives null."""
    return int_or_null(s)


def parse_score(items: str | Column) -> Column:
    """First score text, stripped, as a number; empty list or unreadable gives null."""
    return double_or_null(first_item(items))

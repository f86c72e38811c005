"""Flattening scraped nested film records into metadata columns.

Every field is a native column expression over the record's lists and
structs (higher-order functions for the cast), so a record is normalised in
one projection. Only the currency conversion needs a join: the rate table is
de-duplicated first (a code listed twice keeps its later line) and joined on
the three-letter prefix of each price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetry.functions import (
    convert_price,
    first_item,
    join_sorted_list,
    last_item,
    parse_aspect_ratio,
    parse_duration,
    parse_likes,
    parse_score,
    parse_year,
    person_id,
    price_parts,
    strip_ws,
)
from cinemetry.schemas import FILM_METADATA

# Above this many rows the rate table is joined by shuffle instead of broadcast.
FX_BROADCAST_MAX_ROWS = 100_000


def fx_last_wins(fx: DataFrame, order: str = "line_no") -> DataFrame:
    """One rate per code: the rate of the code's last line (greatest ``order``)."""
    return fx.groupBy("code").agg(F.max_by("rate", order).alias("rate"))


def _rate_table(fx: DataFrame, order: str = "line_no") -> DataFrame:
    rates = fx_last_wins(fx, order)
    if rates.count() <= FX_BROADCAST_MAX_ROWS:
        return F.broadcast(rates)
    return rates


def with_prices_usd(
    records: DataFrame, fx: DataFrame, fields=("budget", "gross"), fx_order: str = "line_no"
) -> DataFrame:
    """Add ``<field>_usd`` (bigint) for each price list field.

    The first list item is stripped; an empty list gives null, an empty
    packed text 0; an amount whose text starts with a known code is converted
    at that code's rate, truncated toward zero; others pass unconverted.
    ``fx_order`` names the rate table's line-order column.
    """
    rates = _rate_table(fx, fx_order)
    out = records
    for f in fields:
        s = strip_ws(first_item(f))
        _, amount, code = price_parts(s)
        out = out.withColumn(f"_{f}_amount", amount).withColumn(f"_{f}_code", code)
        r = rates.select(F.col("code").alias(f"_{f}_rc"), F.col("rate").alias(f"_{f}_rate"))
        out = out.join(r, out[f"_{f}_code"] == r[f"_{f}_rc"], "left")
        out = out.withColumn(f"{f}_usd", convert_price(F.col(f"_{f}_amount"), F.col(f"_{f}_rate"))).drop(
            f"_{f}_amount", f"_{f}_code", f"_{f}_rc", f"_{f}_rate"
        )
    return out


def _likes_sorted_cast(cast: Column) -> Column:
    """Cast members ordered by parsed likes descending, equal likes keeping list order."""
    keyed = F.transform(
        cast,
        lambda m, i: F.struct(
            (-parse_likes(m["actor_facebook_likes"])).alias("neg_likes"),
            i.alias("pos"),
            m["actor_name"].alias("name"),
            parse_likes(m["actor_facebook_likes"]).alias("likes"),
        ),
    )
    return F.array_sort(keyed)


def cast_total_likes(cast: str | Column) -> Column:
    """Sum of parsed likes over the cast; empty cast 0, null cast null, as is a sum that no int holds."""
    c = F.col(cast) if isinstance(cast, str) else cast
    total = F.aggregate(c, F.lit(0).cast("long"), lambda acc, m: acc + parse_likes(m["actor_facebook_likes"]))
    return total.try_cast("int")


def top_cast_columns(cast: str | Column, k: int = 3) -> list[Column]:
    """``actor_{i}_name`` and ``actor_{i}_facebook_likes`` for the k most-liked members."""
    c = F.col(cast) if isinstance(cast, str) else cast
    ranked = _likes_sorted_cast(c)
    cols = []
    for i in range(1, k + 1):
        member = F.try_element_at(ranked, F.lit(i))
        cols.append(member["name"].alias(f"actor_{i}_name"))
        cols.append(member["likes"].alias(f"actor_{i}_facebook_likes"))
    return cols


def director_columns(director: str | Column = "director_info") -> list[Column]:
    """Director name and parsed likes; both null when the record has no director."""
    d = F.col(director) if isinstance(director, str) else director
    return [
        F.when(d.isNotNull(), d["director_name"]).alias("director_name"),
        F.when(d.isNotNull(), parse_likes(d["director_facebook_likes"])).alias("director_facebook_likes"),
    ]


def reject_reason() -> Column:
    """First reason a record cannot be flattened, else null."""
    return (
        F.when(F.col("movie_title").isNull(), F.lit("no_title"))
        .when(parse_score("imdb_score").isNull(), F.lit("no_score"))
        .when(F.col("num_voted_users").isNull(), F.lit("no_votes"))
        .when(F.col("cast_info").isNull(), F.lit("no_cast"))
    )


def first_item_columns() -> list[Column]:
    """Language, country, colour, content rating, year, score and votes of a record."""
    return [
        first_item("language").alias("language"),
        first_item("country").alias("country"),
        first_item("color").alias("color"),
        strip_ws(first_item("content_rating")).alias("content_rating"),
        parse_year("title_year").alias("title_year"),
        parse_score("imdb_score").alias("imdb_score"),
        F.col("num_voted_users"),
    ]


def duration_minutes() -> Column:
    """Minutes from the last duration text of a record, stripped."""
    return parse_duration(strip_ws(last_item("duration")))


def normalize_records(records: DataFrame, fx: DataFrame, fx_order: str = "line_no") -> DataFrame:
    """Nested records to the 27 flat metadata columns; rejected records are left out."""
    valid = records.where(reject_reason().isNull())
    priced = with_prices_usd(valid, fx, fx_order=fx_order)
    flat = priced.select(
        F.col("movie_imdb_link"),
        F.col("movie_title"),
        F.col("num_voted_users"),
        join_sorted_list("plot_keywords").alias("plot_keywords"),
        F.col("num_user_for_reviews"),
        first_item("language").alias("language"),
        first_item("country").alias("country"),
        join_sorted_list("genres").alias("genres"),
        first_item("color").alias("color"),
        F.col("gross_usd").alias("gross"),
        strip_ws(first_item("content_rating")).alias("content_rating"),
        F.col("budget_usd").alias("budget"),
        parse_year("title_year").alias("title_year"),
        parse_likes("num_facebook_like").alias("movie_facebook_likes"),
        parse_score("imdb_score").alias("imdb_score"),
        parse_aspect_ratio("aspect_ratio").alias("aspect_ratio"),
        F.col("num_critic_for_reviews"),
        duration_minutes().alias("duration"),
        cast_total_likes("cast_info").alias("cast_total_facebook_likes"),
        *top_cast_columns("cast_info"),
        *director_columns("director_info"),
    )
    return flat.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FILM_METADATA.fields])


def normalize_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be flattened, with the first reason."""
    return records.select("movie_imdb_link", reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def cast_entity_ids(records: DataFrame) -> DataFrame:
    """Credits per person id over cast members and directors.

    Each record contributes (person, is_cast) pairs; the per-person counts
    are a partial aggregation, so a prolific person is combined map-side.
    """
    cast = records.select(F.explode("cast_info").alias("m")).select(
        person_id(F.col("m.actor_link")).alias("person_id"), F.lit(1).alias("c"), F.lit(0).alias("d")
    )
    directors = records.where(F.col("director_info").isNotNull()).select(
        person_id(F.col("director_info.director_link")).alias("person_id"), F.lit(0).alias("c"), F.lit(1).alias("d")
    )
    return (
        cast.unionByName(directors)
        .where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.sum("c").cast("long").alias("n_cast"), F.sum("d").cast("long").alias("n_director"))
    )

"""Cleaning flat film metadata and reporting on its quality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.functions import numeric_id_from_url, strip_non_ascii, strip_or_blank, strip_ws
from cinemetry.sources.keyed import one_row_per_key


def clean_columns(
    df: DataFrame,
    schema: T.StructType,
    text_columns: Sequence[str],
    fill: Mapping[str, object],
) -> DataFrame:
    """Strip text and fill null numbers, row by row.

    Columns are matched by name and cast to ``schema`` (so a file's column
    order does not matter). Text is stripped of Unicode white space and null
    text becomes ''. Null numbers listed in ``fill`` take their default, cast
    to the column's type before filling so 2.35 stays 2.35.
    """
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in text_columns:
            c = strip_or_blank(c)
        elif f.name in fill:
            c = F.coalesce(c, F.lit(fill[f.name]).cast(types[f.name]))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def clean_metadata(
    df: DataFrame,
    schema: T.StructType,
    text_columns: Sequence[str],
    fill: Mapping[str, object],
) -> DataFrame:
    """Clean the columns and keep one whole row per stripped title.

    Rows sharing a title collapse to one whole row through a map-side-combined
    aggregate, never a window, so a title shared by many rows cannot overload
    one task.
    """
    return one_row_per_key(clean_columns(df, schema, text_columns, fill), ["movie_title"])


def director_mean_score(metadata: DataFrame) -> DataFrame:
    """Film count and mean score per stripped director; null and '' form the group ''.

    Exact repeated rows count once: the distinct is a partial aggregation
    over whole rows, followed by an aggregate per director.
    """
    return (
        metadata.distinct()
        .groupBy(strip_or_blank("director_name").alias("director_name"))
        .agg(F.count(F.lit(1)).alias("n_films"), F.avg("imdb_score").alias("mean_imdb_score"))
    )


def metadata_imdb_ids(metadata: DataFrame) -> DataFrame:
    """Title-page id parsed from each metadata link (null when it cannot be read)."""
    return metadata.select(
        "movie_title", "movie_imdb_link", numeric_id_from_url("movie_imdb_link").alias("imdb_id")
    )


def ascii_titles(films: DataFrame) -> DataFrame:
    """Film titles with every character above U+007F removed."""
    return films.select("movie_id", strip_non_ascii("title").alias("ascii_title"))


def blank_counts(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Null, blank-after-strip and padded counts per text column.

    All counts come from one aggregation pass (three conditional counts per
    column); the single result row is then turned into one row per column.
    """
    aggs = []
    for c in text_columns:
        v = F.col(c)
        s = strip_ws(v)
        aggs += [
            F.count(F.when(v.isNull(), F.lit(1))).alias(f"{c}__null"),
            F.count(F.when(v.isNotNull() & (s == ""), F.lit(1))).alias(f"{c}__blank"),
            F.count(F.when(v.isNotNull() & (s != v), F.lit(1))).alias(f"{c}__padded"),
        ]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`, `{c}__padded`" for c in text_columns)
    return wide.selectExpr(f"stack({len(text_columns)}, {stacked}) as (column_name, n_null, n_blank, n_padded)")


def title_collisions(metadata: DataFrame) -> DataFrame:
    """Stripped titles shared by several rows, with their row and distinct-row counts.

    Two aggregations: whole rows are counted first (one row per distinct
    row), then summed per stripped title, which avoids a count-distinct
    expansion and combines repeats map-side.
    """
    cols = metadata.columns
    per_row = metadata.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(strip_ws("movie_title").alias("movie_title"))
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select("movie_title", F.col("n_rows").cast("long"), "n_distinct")
    )

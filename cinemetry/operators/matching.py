"""Titles that mean the same film although they are spelled differently.

Titles are compared by edit distance, and only near ones are ever paired. If
two titles differ by at most k edits and one is cut into k + 1 pieces, some piece
stands unchanged in the other, at a place that the edits before it can have moved
it to. So titles are joined on pieces, and the distance is taken of those that share
one. The bound k starts at 0 and doubles: most titles find their film while
the pieces are still long and rare, and only the others go on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetry.functions import strip_ws
from cinemetry.session import checkpoint_root

#: A title fits if at most one in this many characters of the longer one is changed.
CHARS_PER_EDIT = 5

NEAREST = "name string, year int, film_name string, film_year int, distance int"


def compared_name(title: Column) -> Column:
    """A title's letters and digits in lower case, with an article at its end moved to the front."""
    moved = F.regexp_replace(strip_ws(title), r"(?is)^(.*), (the|an|a)\z", "$2 $1")
    return F.regexp_replace(F.lower(moved), r"[^\p{L}\p{Nd}]", "")


def name_and_year(title: str) -> tuple[Column, Column]:
    """The compared name of a title and the year that it ends in, such as ``(1999)``, or null."""
    stripped = strip_ws(title)
    year = F.regexp_extract(stripped, r"\(([0-9]{4})\)\z", 1).try_cast("int")
    return compared_name(F.regexp_replace(stripped, r"\([0-9]{4}\)\z", "")), year


def _film_pieces(films: DataFrame, k: int) -> DataFrame:
    """Each film's pieces for a bound of k edits; a piece's key also tells its place and the film's length."""
    length = F.char_length("film_name")
    # A title that fits has at most a quarter more characters, so a fifth of those is a quarter of the film's.
    cut = films.withColumn("length", length).withColumn("edits", F.least(F.lit(k), F.floor(length / (CHARS_PER_EDIT - 1)).cast("int")))
    cut = cut.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    begin, end = (F.expr(f"int((piece + {i}) * length div (edits + 1))") for i in (0, 1))
    # A film with a year fits titles of that year and those without one; a film without a year fits all.
    years = F.array(F.coalesce(F.col("film_year").cast("string"), F.lit("none")), F.lit("any"))
    return cut.select(
        "film_name", "film_year", F.explode(years).alias("years"), "length", "piece", F.substring("film_name", begin + 1, end - begin).alias("part")
    )


def _title_parts(titles: DataFrame, k: int) -> DataFrame:
    """The parts of each title that can be a piece of a film within k edits, keyed as the pieces are."""
    own = F.char_length("name")
    most = F.least(F.lit(k), F.floor(own / (CHARS_PER_EDIT - 1)).cast("int"))
    lengths = titles.withColumn("own", own).withColumn("length", F.explode(F.sequence(F.greatest(F.lit(1), own - most), own + most)))
    longer = F.greatest("own", "length")
    lengths = lengths.withColumn("bound", F.least(F.lit(k), F.floor(longer / CHARS_PER_EDIT).cast("int"))).where("abs(own - length) <= bound")
    edits = F.least(F.lit(k), F.floor(F.col("length") / (CHARS_PER_EDIT - 1)).cast("int"))
    pieces = lengths.withColumn("edits", edits).withColumn("piece", F.explode(F.sequence(F.lit(0), F.least("edits", "bound"))))
    # The first unchanged piece after as many edits as pieces has moved by no more than those, and what follows by no more than the rest.
    low, high = F.expr("greatest(-piece, own - length - (bound - piece))"), F.expr("least(piece, own - length + (bound - piece))")
    moved = pieces.withColumn("low", low).withColumn("high", high).where("low <= high").withColumn("moved", F.explode(F.sequence("low", "high")))
    begin, end = (F.expr(f"int((piece + {i}) * length div (edits + 1))") for i in (0, 1))
    placed = moved.withColumn("begin", begin + F.col("moved")).withColumn("size", end - begin).where("begin >= 0 and begin + size <= own")
    years = F.when(F.col("year").isNull(), F.array(F.lit("any"))).otherwise(F.array(F.col("year").cast("string"), F.lit("none")))
    return placed.select("name", "year", F.explode(years).alias("years"), "length", "piece", F.substring("name", F.col("begin") + 1, F.col("size")).alias("part"))


def nearest_names(titles: DataFrame, films: DataFrame) -> DataFrame:
    """For each distinct (name, year), the (film_name, film_year) with the fewest edits among those that fit.

    A film fits if at most a fifth of the longer name's characters change and the
    years are equal or one is missing. Equally near films all stay; names that are
    empty or that no film fits are absent.
    """
    spark = titles.sparkSession
    checkpoint_root(spark)
    films = films.select("film_name", "film_year").where("film_name != ''").distinct().checkpoint()
    left = titles.select("name", "year").where("name != ''").distinct().checkpoint()
    rounds, k = [], 0
    while not left.isEmpty():
        pairs = _title_parts(left, k).join(_film_pieces(films, k), ["years", "length", "piece", "part"])
        near = pairs.withColumn("distance", F.levenshtein("name", "film_name", k)).where(
            f"distance >= 0 and {CHARS_PER_EDIT} * distance <= greatest(char_length(name), char_length(film_name))"
        )
        near = near.select("name", "year", "film_name", "film_year", "distance").distinct().checkpoint()
        least = near.groupBy("name", "year").agg(F.min("distance").alias("distance"))
        same = [F.col("n.name") == F.col("l.name"), F.col("n.year").eqNullSafe(F.col("l.year"))]
        rounds.append(near.alias("n").join(least.alias("l"), [*same, F.col("n.distance") == F.col("l.distance")], "left_semi"))
        more = left.where(F.floor(F.char_length("name") / (CHARS_PER_EDIT - 1)) > k)
        left = more.alias("n").join(least.alias("l"), same, "left_anti").checkpoint()
        k = max(1, 2 * k)
    return reduce(DataFrame.unionByName, rounds, spark.createDataFrame([], NEAREST))


def title_matches(metadata: DataFrame, films: DataFrame) -> DataFrame:
    """The nearest films of each distinct stripped ``movie_title`` and ``title_year``."""
    asked = metadata.select(strip_ws("movie_title").alias("movie_title"), "title_year").distinct()
    asked = asked.withColumn("name", compared_name(F.col("movie_title")))
    name, year = name_and_year("title")
    known = films.select("movie_id", name.alias("film_name"), year.alias("film_year"))
    found = nearest_names(asked.select("name", F.col("title_year").alias("year")), known)
    named = asked.alias("a").join(found.alias("f"), (F.col("a.name") == F.col("f.name")) & F.col("a.title_year").eqNullSafe(F.col("f.year")))
    named = named.select("movie_title", "title_year", "film_name", "film_year", "distance")
    same_film = (F.col("n.film_name") == F.col("k.film_name")) & F.col("n.film_year").eqNullSafe(F.col("k.film_year"))
    return named.alias("n").join(known.alias("k"), same_film).select("movie_title", "title_year", F.col("movie_id").alias("movieid"), "distance")

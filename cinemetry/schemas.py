"""Declared schemas, keys and cleaning profiles of the catalogue tables.

Every read in the library applies one of these schemas, so no job pays for
schema inference and columns are always matched by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampType()
STRINGS = T.ArrayType(STRING)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILMS = _struct(("movie_id", LONG), ("title", STRING), ("genres", STRING))

FILM_RATINGS = _struct(
    ("user_id", LONG), ("movie_id", LONG), ("rating", DOUBLE), ("rated_at", TIMESTAMP)
)

FILM_LINKS = _struct(("movie_id", LONG), ("imdb_id", LONG), ("tmdb_id", LONG))

FX_RATES = _struct(("code", STRING), ("rate", DOUBLE), ("line_no", INT))

TITLE_PAGES = _struct(
    ("page_id", LONG),
    ("url", STRING),
    ("status", INT),
    ("fetched_at", TIMESTAMP),
    ("html", STRING),
)

LIKE_WIDGETS = _struct(
    ("entity_type", STRING), ("entity_id", STRING), ("fetched_at", TIMESTAMP), ("html", STRING)
)

CAST_MEMBER = _struct(
    ("actor_name", STRING), ("actor_link", STRING), ("actor_facebook_likes", STRING)
)
DIRECTOR = _struct(
    ("director_name", STRING), ("director_link", STRING), ("director_facebook_likes", STRING)
)

# The 20-field nested film record, in the order the crawler saves it.
SCRAPED_FILMS = _struct(
    ("movie_imdb_link", STRING),
    ("imdb_score", STRINGS),
    ("movie_title", STRING),
    ("title_year", STRING),
    ("num_voted_users", INT),
    ("genres", STRINGS),
    ("budget", STRINGS),
    ("color", STRINGS),
    ("gross", STRINGS),
    ("duration", STRINGS),
    ("country", STRINGS),
    ("language", STRINGS),
    ("plot_keywords", STRINGS),
    ("aspect_ratio", STRING),
    ("content_rating", STRINGS),
    ("num_user_for_reviews", INT),
    ("num_critic_for_reviews", INT),
    ("cast_info", T.ArrayType(CAST_MEMBER)),
    ("director_info", DIRECTOR),
    ("num_facebook_like", STRING),
)

# Flat training metadata: 27 columns in the order of the metadata file.
FILM_METADATA = _struct(
    ("color", STRING),
    ("director_name", STRING),
    ("num_critic_for_reviews", INT),
    ("duration", INT),
    ("director_facebook_likes", INT),
    ("actor_3_facebook_likes", INT),
    ("actor_2_name", STRING),
    ("actor_1_facebook_likes", INT),
    ("gross", LONG),
    ("genres", STRING),
    ("actor_1_name", STRING),
    ("movie_title", STRING),
    ("num_voted_users", INT),
    ("cast_total_facebook_likes", INT),
    ("actor_3_name", STRING),
    ("plot_keywords", STRING),
    ("movie_imdb_link", STRING),
    ("num_user_for_reviews", INT),
    ("language", STRING),
    ("country", STRING),
    ("content_rating", STRING),
    ("budget", LONG),
    ("title_year", INT),
    ("actor_2_facebook_likes", INT),
    ("imdb_score", DOUBLE),
    ("aspect_ratio", DOUBLE),
    ("movie_facebook_likes", INT),
)

_UPCOMING_DROPPED = {
    "gross",
    "plot_keywords",
    "num_voted_users",
    "num_user_for_reviews",
    "num_critic_for_reviews",
    "imdb_score",
}

# Films still to be scored: 21 of the training columns, same order.
UPCOMING_FILMS = T.StructType([f for f in FILM_METADATA.fields if f.name not in _UPCOMING_DROPPED])

PAGE_REQUESTS = _struct(("page_id", LONG), ("request_url", STRING))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "films": FILMS,
    "film_ratings": FILM_RATINGS,
    "film_links": FILM_LINKS,
    "fx_rates": FX_RATES,
    "title_pages": TITLE_PAGES,
    "page_requests": PAGE_REQUESTS,
    "like_widgets": LIKE_WIDGETS,
    "scraped_films": SCRAPED_FILMS,
    "film_metadata": FILM_METADATA,
    "upcoming_films": UPCOMING_FILMS,
}

# Rated catalogue, keyed by movieid.
CATALOG = _struct(
    ("movieid", LONG), ("title", STRING), ("genres", STRING), ("imdbid", STRING), ("rating", INT)
)

TEXT_COLUMNS_TRAINING = [
    "movie_title",
    "color",
    "director_name",
    "actor_1_name",
    "actor_2_name",
    "actor_3_name",
    "genres",
    "plot_keywords",
    "movie_imdb_link",
    "language",
    "country",
    "content_rating",
]
TEXT_COLUMNS_UPCOMING = [c for c in TEXT_COLUMNS_TRAINING if c != "plot_keywords"]

# Default values for null numbers when the training metadata is cleaned.
# budget is deliberately absent: a film without a budget is later dropped
# from the training rows.
TRAINING_FILL = {
    "duration": 98,
    "aspect_ratio": 2.35,
    "title_year": 2001,
    "actor_1_facebook_likes": 0,
    "actor_2_facebook_likes": 0,
    "actor_3_facebook_likes": 0,
    "director_facebook_likes": 0,
    "gross": 0,
    "num_critic_for_reviews": 0,
    "num_user_for_reviews": 0,
}

# Default values for null numbers of the films to score.
UPCOMING_FILL = {
    "duration": 98,
    "aspect_ratio": 2.35,
    "title_year": 2001,
    "budget": 4500000,
    "actor_1_facebook_likes": 0,
    "actor_2_facebook_likes": 0,
    "actor_3_facebook_likes": 0,
    "director_facebook_likes": 0,
}

# Model features: five categorical columns, then two continuous ones.
CATEGORICAL_FEATURES = ["director_name", "actor_1_name", "language", "content_rating", "genres"]
CONTINUOUS_FEATURES = ["budget", "cast_total_facebook_likes"]
FEATURE_CODE_NAMES = {
    "director_name": "director_code",
    "actor_1_name": "actor_1_code",
    "language": "language_code",
    "content_rating": "content_rating_code",
    "genres": "genres_code",
}
N_CLASSES = 6

"""Jobs over the original file formats, on small files the test writes."""

from __future__ import annotations

import json

from cinemetry.plans import files


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_catalog_from_csv_files(spark, scratch_dir):
    # made-up catalogue files for the test, CRLF line ends and a quoted title
    with open(f"{scratch_dir}/movies.csv", "w", newline="") as f:
        f.write('movieId,title,genres\r\n1,"Heat, Part 2 (1995)",Action|Crime\r\n2,Balto,(no genres listed)\r\n3,Solo,Drama\r\n')
    with open(f"{scratch_dir}/ratings.csv", "w", newline="") as f:
        f.write("userId,movieId,rating,timestamp\r\n1,1,2.5,1\r\n2,1,2.5,2\r\n3,2,4.5,3\r\n4,9,1.0,4\r\n")
    with open(f"{scratch_dir}/links.csv", "w", newline="") as f:
        f.write("movieId,imdbId,tmdbId\r\n1,42,7\r\n2,12345678,\r\n3,5,\r\n")
    out = files.build_catalog_from_files(
        spark, f"{scratch_dir}/movies.csv", f"{scratch_dir}/ratings.csv", f"{scratch_dir}/links.csv",
        target=f"{scratch_dir}/catalog", url_list_path=f"{scratch_dir}/urls", single_url_file=True,
    )
    assert _sorted(out) == [(1, "Heat, Part 2 (1995)", "Action|Crime", "42", 3), (2, "Balto", "(no genres listed)", "12345678", 5)]
    urls = sorted(r.imdbid for r in spark.read.json(f"{scratch_dir}/urls").collect())
    assert urls == [
        "http://www.filmvault.example/title/tt0000042/?ref_=fn_tt_tt_1",
        "http://www.filmvault.example/title/tt12345678/?ref_=fn_tt_tt_1",
    ]


def test_record_file_to_metadata_csv(spark, scratch_dir):
    # made-up scraped records for the test
    record = {
        "movie_imdb_link": "http://x/title/tt0000001/?ref_=1", "imdb_score": [" 7.5"], "movie_title": "Heat\xa0",
        "title_year": "1995", "num_voted_users": 10, "genres": [" b", "a"], "budget": ["GBP 1,000,000"],
        "color": ["Color"], "gross": ["$5,000"], "duration": ["2h", "2h 49min"], "country": [], "language": ["English"],
        "plot_keywords": [], "aspect_ratio": "2.35 : 1", "content_rating": [" R "], "num_user_for_reviews": 1,
        "num_critic_for_reviews": 2,
        "cast_info": [{"actor_name": "A", "actor_link": "l", "actor_facebook_likes": "2K"},
                      {"actor_name": "B", "actor_link": "l", "actor_facebook_likes": "7"}],
        "director_info": None, "num_facebook_like": "43K",
    }
    bad = dict(record, movie_title=None)
    with open(f"{scratch_dir}/records.json", "w") as f:
        json.dump([record, bad], f)
    with open(f"{scratch_dir}/ccy.csv", "w", newline="") as f:
        f.write("GBP,1.0\r\nGBP,1.25834\r\n")
    flat = files.normalize_record_file(spark, f"{scratch_dir}/records.json", f"{scratch_dir}/ccy.csv", f"{scratch_dir}/out")
    rows = flat.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.movie_title, r.budget, r.gross, r.duration, r.genres, r.country) == ("Heat\xa0", 1258340, 5000, 169, "b|a", None)
    assert (r.cast_total_facebook_likes, r.actor_1_name, r.actor_2_name, r.movie_facebook_likes) == (2007, "A", "B", 43000)
    assert (r.content_rating, r.imdb_score, r.aspect_ratio, r.director_name) == ("R", 7.5, 2.35, None)


def test_metadata_csv_file_is_cleaned_and_keyed(spark, scratch_dir):
    # made-up upcoming films for the test: columns out of order, padding, a repeat
    with open(f"{scratch_dir}/upcoming.csv", "w", newline="") as f:
        f.write("actor_3_name,movie_title,budget,language,duration\r\n"
                "x,Sing\xa0,,None,\r\n"
                "x,Sing\xa0,,None,\r\n"
                "y,\"Up, Again\",100,,90\r\n")
    stored = files.load_metadata_file(spark, f"{scratch_dir}/upcoming.csv", target=f"{scratch_dir}/t", upcoming=True)
    got = {r.movie_title: (r.budget, r.language, r.duration, r.title_year, r.color) for r in stored.collect()}
    assert got == {"Sing": (4500000, "None", 98, 2001, ""), "Up, Again": (100, "", 90, 2001, "")}

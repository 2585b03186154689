"""Jobs over small tables whose right answers are written out by hand."""

import pytest
from reelhouse.plans import normalized, store_stats, validation


@pytest.fixture
def tables(spark, tmp_path):
    def write(**frames):
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_missing_years_do_not_count(spark, tables):
    some = tables(movie_store=([(None,), (1990,), (2001,)], "start_year long"))
    assert rows(store_stats.year_range(spark, some)) == [(1990, 2001)]


def test_title_upsert_updates_the_first_of_repeated_titles(spark):
    store = spark.createDataFrame(
        [(5, "tt1", "old", 1, ["x"], ["d"], ["a"], [1.0]), (9, "tt1", "old", 1, ["x"], ["d"], ["a"], [1.0])],
        "id long, tconst string, primary_title string, start_year long, genres array<string>, "
        "directors array<string>, actors array<string>, embedding array<float>")
    basics = spark.createDataFrame(
        [("tt1", "movie", "new", "2000", "Drama"), ("tt2", "movie", "\\N", "199x", "A, B"), ("tt3", "short", "s", "1", "A")],
        "tconst string, titleType string, primaryTitle string, startYear string, genres string")
    once = normalized.titles_upserted(store, basics)
    assert rows(once) == [
        (10, "tt2", None, None, ["A", " B"], None, None, None),
        (5, "tt1", "new", 2000, ["Drama"], ["d"], ["a"], [1.0]), (9, "tt1", "old", 1, ["x"], ["d"], ["a"], [1.0])]
    assert rows(normalized.titles_upserted(once, basics)) == rows(once)


def test_second_load_appends_only_missing_links(spark):
    schema = "tconst string, nconst string, role string"
    links = spark.createDataFrame([("tt1", "nm1", "actor"), ("tt1", "nm1", "director"), ("tt2", "nm2", "actor")], schema)
    stored = spark.createDataFrame([("tt1", "nm1", "actor"), ("tt9", "nm9", "actor")], schema)
    assert rows(normalized.missing_links(links, stored)) == [("tt1", "nm1", "director"), ("tt2", "nm2", "actor")]


def test_validation_reasons(spark, tables):
    folder = tables(
        title_basics=([("tt1", "movie", "A", "1990", "Drama"), ("tt1", "movie", "A", "1990", "Drama"),
                       ("tt2", "Movie", "", "199x", "\\N"), ("tt3", "tvPilot", "B", None, "Drama")],
                      "tconst string, titleType string, primaryTitle string, startYear string, genres string"),
        title_principals=([("tt1", 1, "nm1", "actor"), ("tt1", 1, "nm2", "actor"), ("tt1", 2, "nm1", "Actor"),
                           ("tt9", 1, "nm9", "self"), ("tt9", 1, "nm9", "self")],
                          "tconst string, ordering int, nconst string, category string"),
        name_basics=([("nm1", " Ann", "1950"), ("nm2", "B | C", "95"), ("nm2", "B | C", "95"), ("nm3", None, "\\N")],
                     "nconst string, primaryName string, birthYear string"),
        catalog_feed=([(1, "A", "1990.0", [0.0] * 73), (2, None, "x", [float("nan")]), (2, None, "x", [float("nan")])],
                      "seq long, primaryTitle string, startYear string, embedding array<float>"),
        movie_store=([("tt1",)], "tconst string"),
        rec_requests=([(1, "similar", None, "tt1", None), (2, "similar", None, "tt2", 0), (3, "details", None, None, 5),
                       (4, "text", None, None, 51), (5, "filter", None, None, 50)],
                      "request_id long, kind string, query string, seed_tconst string, k int"))
    assert rows(validation.validate_title_dump(spark, folder)) == [
        ("tt1", "repeated", 1), ("tt2", "bad_year", 1), ("tt2", "missing_genres", 1), ("tt2", "missing_title", 1),
        ("tt2", "unknown_type", 1)]
    assert rows(validation.validate_principals(spark, folder)) == [
        ("position_clash", 2, 1), ("repeated", 1, 1), ("unknown_category", 1, 1), ("unknown_person", 1, 1),
        ("unknown_title", 1, 1)]
    assert rows(validation.validate_name_dump(spark, folder)) == [
        ("nm1", "padded_name", 1), ("nm2", "bad_birth_year", 2), ("nm2", "pipe_in_name", 2), ("nm2", "repeated", 1),
        ("nm3", "missing_name", 1)]
    assert rows(validation.validate_catalog_feed(spark, folder)) == [
        (2, "bad_year", 1), (2, "missing_title", 1), (2, "nan_in_vector", 1), (2, "redelivered", 1), (2, "wrong_width", 1)]
    assert rows(validation.validate_requests(spark, folder)) == [
        (2, "bad_limit"), (2, "unknown_seed"), (3, "missing_input"), (4, "bad_limit"), (4, "missing_input")]

"""Strict readers of raw lines and text files, including malformed input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from factorlab.sources import lines as L


def _write(path, text, encoding="utf-8"):
    with open(path, "wb") as f:
        f.write(text.encode(encoding))
    return path


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="factorlab-readers-")


def _lines(spark, rows):
    return spark.createDataFrame([(i + 1, "f", i + 1, r) for i, r in enumerate(rows)], "line_id bigint, file string, line_no bigint, line string")


def test_rating_line_reasons(spark):
    # Lines made up for the test, many of them malformed on purpose.
    rows = [
        "1\t2\t3.5\t1700000000",      # ok, with time
        "1\t2\t4",                    # ok, no time
        " 7\t8\t4.0\t12\textra\r",    # ok: leading space, fifth field, trailing CR
        "1\t2\t3\tnot-a-time",        # ok, non-numeric fourth field
        "",                           # blank
        "   \t ",                     # blank after trailing whitespace removal
        "1\t2",                       # too few fields
        "1::2::3::4",                 # one field
        "1.5\t2\t3",                  # bad id
        "4294967297\t2\t3",           # id beyond 32 bits
        "1\t2\tfour",                 # bad rating
        "1\t2\tinf",                  # not finite
        "1\t2\t\t5",                  # empty rating
        "# comment line",             # one field
    ]
    got = {r["line_id"]: r for r in L.judge_rating_lines(_lines(spark, rows)).collect()}
    reasons = [got[i + 1]["reason"] for i in range(len(rows))]
    assert reasons == [None, None, None, None, "blank", "blank", "too_few_fields", "too_few_fields",
                       "bad_id", "bad_id", "bad_rating", "bad_rating", "bad_rating", "too_few_fields"]
    assert (got[1]["user_id"], got[1]["item_id"], got[1]["rating"]) == (1, 2, 3.5)
    assert got[1]["rated_at"] is not None and got[2]["rated_at"] is None and got[4]["rated_at"] is None
    assert (got[3]["user_id"], got[3]["rating"]) == (7, 4.0)


def test_pair_lines_ignore_the_rating(spark):
    rows = ["1\t2\tfour", "1\t2", "1", "x\t2"]
    got = [r["reason"] for r in L.judge_pair_lines(_lines(spark, rows)).orderBy("line_id").collect()]
    assert got == [None, None, "too_few_fields", "bad_id"]


def test_vector_line_statuses(spark):
    # Lines made up for the test, many of them malformed on purpose.
    rows = ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 ", "1e-01 2 3 4 5 6 7 8", "1  2 3 4 5 6 7 8",
            "1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8 9", "1 2 3 nan 5 6 7 8", "", "1\t2 3 4 5 6 7 8", "1,5 2 3 4 5 6 7 8"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "point_id bigint, line string")
    got = [r["status"] for r in L.judge_vector_lines(df, 8).orderBy("point_id").collect()]
    assert got == ["ok", "ok", "ok", "bad_token", "bad_width", "bad_width", "bad_token", "blank", "bad_token", "bad_token"]
    prefix = {r["point_id"]: r["features"] for r in L.read_vector_prefix(df, 3).collect()}
    assert prefix[0] == [1.0, 2.0, 3.0] and prefix[6] == [1.0, 2.0, 3.0] and 3 not in prefix and 8 not in prefix


def test_ratings_file_reader(spark, folder):
    path = _write(os.path.join(folder, "r.tsv"), "1\t10\t4\t881250949\n2\t20\t3.5\n")
    rows = sorted(tuple(r) for r in L.read_ratings_file(spark, path).collect())
    assert rows == [(1, 10, 4.0), (2, 20, 3.5)]


# Malformed files made up for the test.
@pytest.mark.parametrize("bad", ["1\t2\n\n", "1\t2\t3\n1.5\t2\t3\n", "4294967297\t1\t3\n", "1\t2\n"])
def test_ratings_file_reader_fails_on_bad_lines(spark, folder, bad):
    path = _write(os.path.join(folder, "bad.tsv"), "1\t10\t4\n" + bad)
    with pytest.raises(Exception, match="malformed"):
        L.read_ratings_file(spark, path).collect()


def test_vectors_file_reader(spark, folder):
    ok = _write(os.path.join(folder, "v.txt"), "0.0 0.0 0.0 \n0.1 0.1 0.1\n9.0 9.0 9.0\n")
    assert sorted(r["features"] for r in L.read_vectors_file(spark, ok).collect())[0] == [0.0, 0.0, 0.0]
    prefix = _write(os.path.join(folder, "p.txt"), "1 2 3 junk\n4 5 6\n")
    assert sorted(r["features"] for r in L.read_vectors_file(spark, prefix, dims=3).collect()) == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]]
    for name, text, dims in (("two.txt", "1  2 3\n", None), ("short.txt", "1 2\n", 3)):
        path = _write(os.path.join(folder, name), text)
        with pytest.raises(Exception, match="malformed"):
            L.read_vectors_file(spark, path, dims=dims).collect()


def test_users_file_keeps_zip_codes(spark, folder):
    path = _write(os.path.join(folder, "u.user"), "1|24|M|technician|00123\n2|53|F|other|A1B2C\n")
    zips = [r["zip"] for r in L.read_users_file(spark, path).orderBy("user_id").collect()]
    assert zips == ["00123", "A1B2C"]


def test_other_rating_separators(spark, folder):
    colon = _write(os.path.join(folder, "r.dat"), "1::10::5::978300760\n2::20::3\n")
    comma = _write(os.path.join(folder, "r.csv"), "1,1,5.0\n1,2,1.0\n")
    assert sorted(tuple(r) for r in L.read_ratings_file(spark, colon, sep="::").collect()) == [(1, 10, 5.0), (2, 20, 3.0)]
    assert sorted(tuple(r) for r in L.read_ratings_file(spark, comma, sep=",").collect()) == [(1, 1, 5.0), (1, 2, 1.0)]
    assert sorted(tuple(r) for r in L.read_pairs_file(spark, colon, sep="::").collect()) == [(1, 10), (2, 20)]


def test_line_ends_inside_tokens_and_impossible_times(spark):
    # Deliberately malformed lines, made up for the test.
    lines = ["5\r\t3\t4", "5\t3\t4\t99999999999999", "5\t3\t4\t" + "9" * 30, "5\t3\t4\t0\r"]
    got = L.judge_rating_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r["reason"] for r in got] == ["bad_id", None, None, None]
    assert [r["rated_at"] is None for r in got] == [True, True, True, False]
    vectors = spark.createDataFrame([("1 2 3\r",), ("1 2 3 ",)], "line string")
    assert [r["status"] for r in L.judge_vector_lines(vectors, width=3).collect()] == ["bad_token", "ok"]

"""Strict readers for raw text lines: rating files, pair files and vector files.

Each reader works on a DataFrame with a ``line`` column, so the same rules apply
to a table of received lines, to text files read with ``spark.read.text`` and to
a stream. ``judge_*`` functions keep every row and add a reason (null when the
line passes); ``read_*`` functions keep only the lines that pass.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions.parsing import INT_TOKEN, is_finite_decimal, is_int32, strip_trailing, trim_spaces

# Rejection reasons of a rating line, in the order they are checked.
RATING_REASONS = ("blank", "too_few_fields", "bad_id", "bad_rating")
# Epoch seconds from the start of year 1 to the end of year 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
# Outcomes of a vector line, in the order they are checked.
VECTOR_STATUSES = ("ok", "blank", "bad_token", "bad_width")


def _rating_tokens(lines: DataFrame, line_col: str, sep: str = "\t") -> DataFrame:
    """Stage 1: the line without trailing whitespace, split on ``sep``, with trimmed tokens."""
    body = strip_trailing(F.col(line_col), "\r\t ")
    staged = lines.select("*", body.alias("_body"))
    staged = staged.select("*", F.split("_body", re.escape(sep), -1).alias("_fields"))
    return staged.select(
        "*",
        F.size("_fields").alias("_n"),
        *[trim_spaces(F.get(F.col("_fields"), i)).alias(name) for i, name in enumerate(("_u", "_i", "_r", "_t"))],
    )


_STAGING = ["_body", "_fields", "_n", "_u", "_i", "_r", "_t", "_ok"]


def judge_rating_lines(lines: DataFrame, line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Add ``reason``, ``user_id``, ``item_id``, ``rating`` and ``rated_at`` to every line.

    Trailing carriage returns, tabs and spaces are removed and the rest is split
    on tabs. The first failing check names the reason; fields after the third are
    ignored except that a decimal-integer fourth field is read as epoch seconds
    (null outside the years 1 to 9999).
    Each stage is its own projection, so the parsing runs once per line.
    ``sep`` may be any literal separator (``"::"`` and ``","`` files work too).
    """
    t = _rating_tokens(lines, line_col, sep)
    reason = (
        F.when(F.length("_body") == 0, F.lit("blank"))
        .when(F.col("_n") < 3, F.lit("too_few_fields"))
        .when(~(is_int32(F.col("_u")) & is_int32(F.col("_i"))), F.lit("bad_id"))
        .when(~is_finite_decimal(F.col("_r")), F.lit("bad_rating"))
    )
    judged = t.select("*", reason.alias("reason")).select("*", F.col("reason").isNull().alias("_ok"))
    ok = F.col("_ok")
    seconds = F.when(F.col("_t").rlike(INT_TOKEN), F.col("_t").try_cast("bigint"))
    epoch = F.when(seconds.between(*EPOCH_RANGE), seconds)
    return judged.select(
        "*",
        F.when(ok, F.col("_u").cast("int").cast("bigint")).alias("user_id"),
        F.when(ok, F.col("_i").cast("int").cast("bigint")).alias("item_id"),
        F.when(ok, F.col("_r").cast("double")).alias("rating"),
        F.when(ok & (F.col("_n") >= 4), F.timestamp_seconds(epoch)).alias("rated_at"),
    ).drop(*_STAGING)


def read_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid rating lines as ``line_id, file, user_id, item_id, rating``."""
    judged = judge_rating_lines(lines)
    return judged.where(F.col("reason").isNull()).select("line_id", "file", "user_id", "item_id", "rating")


def judge_pair_lines(lines: DataFrame, line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Add ``reason``, ``user_id`` and ``item_id``; the third and later fields are never examined."""
    t = _rating_tokens(lines, line_col, sep)
    reason = (
        F.when(F.length("_body") == 0, F.lit("blank"))
        .when(F.col("_n") < 2, F.lit("too_few_fields"))
        .when(~(is_int32(F.col("_u")) & is_int32(F.col("_i"))), F.lit("bad_id"))
    )
    judged = t.select("*", reason.alias("reason")).select("*", F.col("reason").isNull().alias("_ok"))
    ok = F.col("_ok")
    return judged.select(
        "*",
        F.when(ok, F.col("_u").cast("int").cast("bigint")).alias("user_id"),
        F.when(ok, F.col("_i").cast("int").cast("bigint")).alias("item_id"),
    ).drop(*_STAGING)


def read_pair_lines(lines: DataFrame) -> DataFrame:
    """Valid pair lines as ``line_id, file, user_id, item_id``."""
    judged = judge_pair_lines(lines)
    return judged.where(F.col("reason").isNull()).select("line_id", "file", "user_id", "item_id")


def judge_vector_lines(lines: DataFrame, width: int | None = 8, line_col: str = "line") -> DataFrame:
    """Add ``status`` and ``features`` (``array<double>``) to every vector line.

    Trailing spaces are removed, then the line is split on single spaces, so a
    doubled space or a tab leaves a token that is not a number. ``width=None``
    accepts any width (every line of one file must still agree when it is used).
    """
    staged = lines.select("*", strip_trailing(F.col(line_col), " ").alias("_body"))
    staged = staged.select("*", F.split("_body", " ", -1).alias("_tokens"))
    tokens = F.col("_tokens")
    any_bad = F.exists(tokens, lambda t: ~is_finite_decimal(t))
    status = F.when(F.length("_body") == 0, F.lit("blank")).when(any_bad, F.lit("bad_token"))
    if width is not None:
        status = status.when(F.size(tokens) != width, F.lit("bad_width"))
    status = status.otherwise(F.lit("ok"))
    judged = staged.select("*", status.alias("status"))
    return judged.select(
        "*", F.when(F.col("status") == "ok", tokens.cast("array<double>")).alias("features")
    ).drop("_body", "_tokens")


def read_vector_lines(lines: DataFrame, width: int | None = 8) -> DataFrame:
    """Valid vector lines as ``point_id, features``; repeated rows stay repeated."""
    judged = judge_vector_lines(lines, width)
    return judged.where(F.col("status") == "ok").select("point_id", "features")


def read_vector_prefix(lines: DataFrame, dims: int = 3) -> DataFrame:
    """The first ``dims`` numbers of each line; later tokens are neither parsed nor checked."""
    body = strip_trailing(F.col("line"), " ")
    tokens = F.split(body, " ", -1)
    head = F.slice(tokens, 1, dims)
    ok = (F.length(body) > 0) & (F.size(tokens) >= dims) & F.forall(head, is_finite_decimal)
    return lines.where(ok).select("point_id", head.cast("array<double>").alias("features"))


# ---------------------------------------------------------------------------
# Text files in the service's native layouts (headerless, one record per line)
# ---------------------------------------------------------------------------

def _text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_ratings_file(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Strictly read ``user, item, rating[, ...]`` files split on ``sep``; a bad line fails the job."""
    judged = judge_rating_lines(_text(spark, path), sep=sep)
    checked = judged.where(F.when(F.col("reason").isNotNull(), F.raise_error(
        F.concat(F.lit("malformed rating line ("), F.col("reason"), F.lit("): "), F.col("line")))).isNull())
    return checked.select("user_id", "item_id", "rating")


def read_pairs_file(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Strictly read ``user, item[, ...]`` files split on ``sep``; a bad line fails the job."""
    judged = judge_pair_lines(_text(spark, path), sep=sep)
    checked = judged.where(F.when(F.col("reason").isNotNull(), F.raise_error(
        F.concat(F.lit("malformed pair line ("), F.col("reason"), F.lit("): "), F.col("line")))).isNull())
    return checked.select("user_id", "item_id")


def read_vectors_file(spark: SparkSession, path: str, dims: int | None = None) -> DataFrame:
    """Strictly read space-separated vectors.

    With ``dims`` only the first ``dims`` numbers are read and a shorter line
    fails; without it every number is read and all lines must share one width.
    """
    lines = _text(spark, path).withColumn("point_id", F.monotonically_increasing_id())
    if dims is not None:
        body = strip_trailing(F.col("line"), " ")
        tokens = F.split(body, " ", -1)
        head = F.slice(tokens, 1, dims)
        bad = (F.size(tokens) < dims) | ~F.forall(head, is_finite_decimal)
        return lines.select(
            F.when(bad, F.raise_error(F.concat(F.lit("malformed vector line: "), F.col("line"))))
            .otherwise(head.cast("array<double>"))
            .alias("features")
        )
    judged = judge_vector_lines(lines, width=None)
    bad = F.col("status") != "ok"
    out = judged.select(
        F.when(bad, F.raise_error(F.concat(F.lit("malformed vector line: "), F.col("line"))))
        .otherwise(F.col("features"))
        .alias("features")
    )
    return out


def read_users_file(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated ``id|age|gender|occupation|zip``; strings are kept as written."""
    fields = F.split(F.col("line"), r"\|", -1)
    lines = _text(spark, path)
    bad = (F.size(fields) < 5) | ~is_int32(F.get(fields, 0))
    return lines.select(
        F.when(bad, F.raise_error(F.concat(F.lit("malformed user line: "), F.col("line"))))
        .otherwise(F.get(fields, 0).cast("int").cast("bigint"))
        .alias("user_id"),
        F.get(fields, 1).alias("age"),
        F.get(fields, 2).alias("gender"),
        F.get(fields, 3).alias("occupation"),
        F.get(fields, 4).alias("zip"),
    )


def _decoded_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Lines of text files in any charset, one row per line, split across tasks.

    ``spark.read.text`` assumes UTF-8; the CSV reader decodes other charsets, and
    with quoting off and a separator that never occurs it returns whole lines.
    """
    return (
        spark.read.option("encoding", encoding)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .schema("line string")
        .csv(path)
    )


def read_items_file(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Pipe-separated ``id|title|date|video date|url|flag|flag|...``.

    Bytes are decoded with ``encoding`` so accented titles survive. Fields 2-4
    are dropped; fields from the sixth on become ``genre_flags``.
    """
    fields = F.split(F.col("line"), r"\|", -1)
    bad = (F.size(fields) < 5) | ~is_int32(F.get(fields, 0))
    return _decoded_lines(spark, path, encoding).select(
        F.when(bad, F.raise_error(F.concat(F.lit("malformed item line: "), F.col("line"))))
        .otherwise(F.get(fields, 0).cast("int").cast("bigint"))
        .alias("item_id"),
        F.get(fields, 1).alias("title"),
        F.slice(fields, 6, 1 << 20).alias("genre_flags"),
    )


def read_genres_file(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated ``name|index`` dictionary; blank lines are skipped."""
    lines = _text(spark, path).where(F.length("line") > 0)
    fields = F.split(F.col("line"), r"\|", -1)
    bad = (F.size(fields) < 2) | ~is_int32(trim_spaces(F.get(fields, 1)))
    return lines.select(
        F.when(bad, F.raise_error(F.concat(F.lit("malformed genre line: "), F.col("line"))))
        .otherwise(trim_spaces(F.get(fields, 1)).cast("int"))
        .alias("genre_id"),
        F.get(fields, 0).alias("genre"),
    )


def _catalog_fields(lines: DataFrame, least: int) -> DataFrame:
    """Add ``fields`` of pipe-separated catalog lines and ``reason`` (null when the line has an id and enough fields)."""
    body = strip_trailing(F.col("line"), "\r|")
    staged = lines.select("line_id", "file", "line", body.alias("_body"), F.split(body, r"\|", -1).alias("fields"))
    staged = staged.withColumn("_id", trim_spaces(F.get("fields", F.lit(0))))
    reason = F.when(F.col("_body") == "", "blank").when(F.size("fields") < least, "too_few_fields").when(~is_int32(F.col("_id")), "bad_id")
    return staged.select("line_id", "file", "line", "fields", F.col("_id").try_cast("bigint").alias("id"), reason.alias("reason"))


def judge_user_lines(lines: DataFrame) -> DataFrame:
    """Lines ``user|age|gender|occupation|zip``, attributes as written, each with its ``reason`` for rejection or null."""
    names = ("age", "gender", "occupation", "zip")
    values = [F.get("fields", F.lit(n)).alias(name) for n, name in enumerate(names, 1)]
    return _catalog_fields(lines, 5).select("line_id", "file", "line", "reason", F.col("id").alias("user_id"), *values)


def judge_item_lines(lines: DataFrame) -> DataFrame:
    """Lines ``item|title|date|video date|url|flag|...`` with raw ``flags``, each with its ``reason`` for rejection or null."""
    flags = F.slice("fields", F.lit(6), F.greatest(F.size("fields") - 5, F.lit(0)))
    return _catalog_fields(lines, 2).select(
        "line_id", "file", "line", "reason", F.col("id").alias("item_id"), F.get("fields", F.lit(1)).alias("title"), flags.alias("flags")
    )


def read_genre_lines(lines: DataFrame) -> DataFrame:
    """Lines ``genre|index`` as ``index, genre, line_id``; an index is text, and shorter lines are skipped."""
    fields = F.split(strip_trailing(F.col("line"), "\r|"), r"\|", -1)
    return lines.where(F.size(fields) >= 2).select(F.get(fields, F.lit(1)).alias("index"), F.get(fields, F.lit(0)).alias("genre"), "line_id")

"""SQL fragments for plain-SQL statements, over the input tables, of what the
jobs compute. Each job module keeps its own ``*_SQL`` constants built from
these pieces; tests run them on DuckDB and compare with the Spark results.

Sums are written as left folds (``list_reduce``) so they add in the same order
as the Spark expressions.
"""

from __future__ import annotations


def dot(a: str, b: str) -> str:
    return f"list_reduce(list_transform(list_zip({a}, {b}), lambda p: p[1] * p[2]), lambda s, x: s + x)"


def sq_dist(a: str, b: str) -> str:
    return f"list_reduce(list_transform(list_zip({a}, {b}), lambda p: (p[1] - p[2]) * (p[1] - p[2])), lambda s, x: s + x)"


def nearest(features: str, centers: str) -> str:
    """``{'d': sq_dist, 'c': cluster}`` of the nearest center in a list of ``{cluster, center}``."""
    return (
        f"list_sort(list_transform({centers}, lambda c: {{'d': {sq_dist(features, 'c.center')}, 'c': c.cluster}}))[1]"
    )


# Latest factorization version of each model (highest version present in both
# factor tables) and that version's factors widened to double.
LATEST_FACTORS = """
als_latest AS (
  SELECT model_name, max(version) AS version
  FROM (SELECT DISTINCT model_name, version FROM user_factors) u
  JOIN (SELECT DISTINCT model_name, version FROM item_factors) i USING (model_name, version)
  GROUP BY model_name
),
latest_users AS (
  SELECT f.model_name, f.version, f.user_id AS id, CAST(f.features AS DOUBLE[]) AS features
  FROM user_factors f JOIN als_latest USING (model_name, version)
),
latest_items AS (
  SELECT f.model_name, f.version, f.item_id AS id, CAST(f.features AS DOUBLE[]) AS features
  FROM item_factors f JOIN als_latest USING (model_name, version)
)"""

# Highest version of each k-means model, its centers, and the centers as one list per model.
LATEST_CENTERS = """
km_latest AS (SELECT model_name, max(version) AS version FROM saved_centers GROUP BY model_name),
latest_centers AS (
  SELECT c.model_name, c.version, c.cluster, CAST(c.center AS DOUBLE[]) AS center
  FROM saved_centers c JOIN km_latest USING (model_name, version)
),
center_lists AS (
  SELECT model_name, version, list({'cluster': cluster, 'center': center} ORDER BY cluster) AS centers,
         max(len(center)) AS width
  FROM latest_centers GROUP BY model_name, version
)"""

# Usable rating rows.
CLEAN_RATINGS = """
clean AS (
  SELECT user_id, item_id, rating, rated_at, loaded_at FROM ratings
  WHERE rating IS NOT NULL AND isfinite(rating)
    AND user_id BETWEEN -2147483648 AND 2147483647
    AND item_id BETWEEN -2147483648 AND 2147483647
)"""

INT_TOKEN = "'[+-]?[0-9]+'"
DECIMAL_TOKEN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def trim_spaces(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^ +', ''), ' +$', '')"


def is_int32(x: str) -> str:
    return f"(coalesce(regexp_full_match({x}, {INT_TOKEN}), false) AND try_cast({x} AS INTEGER) IS NOT NULL)"


def is_decimal(x: str) -> str:
    return f"(coalesce(regexp_full_match({x}, {DECIMAL_TOKEN}), false) AND coalesce(isfinite(try_cast({x} AS DOUBLE)), false))"


# Every rating line judged: reason (null when valid) and typed fields.
JUDGED_RATING_LINES = f"""
rl_split AS (
  SELECT line_id, file, line_no, line, regexp_replace(line, '[\\r\\t ]+$', '') AS body
  FROM rating_lines
),
rl_fields AS (
  SELECT *, string_split(body, chr(9)) AS fs FROM rl_split
),
rl_tokens AS (
  SELECT *, {trim_spaces("fs[1]")} AS u_tok, {trim_spaces("fs[2]")} AS i_tok,
         {trim_spaces("fs[3]")} AS r_tok, {trim_spaces("fs[4]")} AS t_tok
  FROM rl_fields
),
judged_lines AS (
  SELECT *,
    CASE WHEN body = '' THEN 'blank'
         WHEN len(fs) < 3 THEN 'too_few_fields'
         WHEN NOT ({is_int32("u_tok")} AND {is_int32("i_tok")}) THEN 'bad_id'
         WHEN NOT {is_decimal("r_tok")} THEN 'bad_rating'
    END AS reason,
    CASE WHEN body = '' THEN 'blank'
         WHEN len(fs) < 2 THEN 'too_few_fields'
         WHEN NOT ({is_int32("u_tok")} AND {is_int32("i_tok")}) THEN 'bad_id'
    END AS pair_reason
  FROM rl_tokens
)"""

# Every vector line judged for width 8, plus the valid 8-wide points.
JUDGED_POINT_LINES = f"""
pl_split AS (
  SELECT point_id, line, regexp_replace(line, ' +$', '') AS body FROM point_lines
),
pl_tokens AS (
  SELECT *, string_split(body, ' ') AS toks FROM pl_split
),
judged_points AS (
  SELECT point_id, line, toks,
    CASE WHEN body = '' THEN 'blank'
         WHEN len(list_filter(toks, lambda t: NOT {is_decimal("t")})) > 0 THEN 'bad_token'
         WHEN len(toks) <> 8 THEN 'bad_width'
         ELSE 'ok'
    END AS status
  FROM pl_tokens
),
points AS (
  SELECT point_id, list_transform(toks, lambda t: CAST(t AS DOUBLE)) AS features
  FROM judged_points WHERE status = 'ok'
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n" + body.strip("\n")

"""DuckDB SQL that states what the vector and nearest-centre jobs compute, for the tests.

Lists are 1-based in DuckDB. Distances are folded left to right as in the jobs, and means
are sums times 1/n, so results agree to the last bits except for the order of summation.
"""

DIM = 8


def _dist(a: str, b: str, dim: int = DIM) -> str:
    return (
        f"list_reduce(list_transform(range(1, {dim + 1}), "
        f"lambda i: ({b}[i] - {a}[i]) * ({b}[i] - {a}[i])), lambda s, x: s + x)"
    )


def _finite(v: str, dim: int = DIM) -> str:
    return f"list_bool_and(list_transform({v}[1:{dim}], lambda x: isfinite(x)))"


def _mean_list(v: str, dim: int = DIM) -> str:
    return "[" + ", ".join(f"sum({v}[{i}]) * (1.0::DOUBLE / count(*))" for i in range(1, dim + 1)) + "]"


# Distinct points with at least DIM non-null leading coordinates; v holds those coordinates.
USABLE_POINTS = f"""
p AS (SELECT DISTINCT ON (point_id) point_id, dataset, coords FROM points),
usable AS (
  SELECT point_id, dataset, coords[1:{DIM}]::DOUBLE[] AS v FROM p
  WHERE coords IS NOT NULL AND len(coords) >= {DIM} AND list_count(coords[1:{DIM}]) = {DIM}
),
finite AS (SELECT * FROM usable WHERE {_finite('v')}),
seeds AS (SELECT cid, center[1:{DIM}]::DOUBLE[] AS c FROM seed_centers)"""

NEAREST = (
    "WITH"
    + USABLE_POINTS
    + f""",
dists AS (SELECT f.point_id, f.dataset, s.cid, {_dist('f.v', 's.c')} AS dist2 FROM finite f, seeds s),
nearest AS (
  SELECT point_id, dataset, cid, dist2,
         row_number() OVER (PARTITION BY point_id ORDER BY dist2, cid) AS rk
  FROM dists
)
"""
)

NEAREST_CENTER_SQL = NEAREST + "SELECT point_id, cid, dist2 FROM nearest WHERE rk = 1"

OUTLIER_POINTS_SQL = NEAREST + "SELECT point_id, dataset, cid, dist2 FROM nearest WHERE rk = 1 AND dist2 > 2500"

CLUSTER_COST_SQL = (
    NEAREST
    + """, per AS (
  SELECT cid, count(*) AS n, sum(dist2) AS sse, max(dist2) AS mx FROM nearest WHERE rk = 1 GROUP BY cid
)
SELECT s.cid, coalesce(per.n, 0)::BIGINT AS n, coalesce(per.sse, 0.0) AS sse, per.mx AS max_dist2
FROM seed_centers s LEFT JOIN per USING (cid)"""
)

SQUARED_DISTANCE_SQL = (
    "WITH"
    + USABLE_POINTS
    + f"\nSELECT u.point_id, s.cid, {_dist('u.v', 's.c')} AS dist2 FROM usable u, seeds s"
)

KNN_TO_CENTERS_SQL = (
    "WITH"
    + USABLE_POINTS
    + f""",
ranked AS (
  SELECT s.cid, f.point_id, {_dist('f.v', 's.c')} AS dist2,
         row_number() OVER (PARTITION BY s.cid ORDER BY {_dist('f.v', 's.c')}, f.point_id) AS rank
  FROM finite f, seeds s
)
SELECT cid, rank::INTEGER AS rank, point_id, dist2 FROM ranked WHERE rank <= 5"""
)

CENTER_SEPARATION_SQL = (
    "WITH"
    + USABLE_POINTS
    + f"\nSELECT a.cid AS cid_a, b.cid AS cid_b, {_dist('a.c', 'b.c')} AS dist2 FROM seeds a, seeds b WHERE a.cid < b.cid"
)

CENTROIDS_SQL = (
    "WITH" + USABLE_POINTS + f"\nSELECT dataset, count(*)::BIGINT AS n, {_mean_list('v')} AS center FROM finite GROUP BY dataset"
)

VECTOR_SUM_SQL = (
    "WITH"
    + USABLE_POINTS
    + """,
per AS (
  SELECT dataset, count(*) AS n, ["""
    + ", ".join(f"sum(v[{i}])" for i in range(1, DIM + 1))
    + f"""] AS s FROM usable GROUP BY dataset
)
SELECT dataset, (unnest(range(0, {DIM})))::INTEGER AS pos, n::BIGINT AS n, unnest(s) AS s FROM per"""
)

DATASET_SPREAD_SQL = (
    "WITH"
    + USABLE_POINTS
    + f""",
means AS (SELECT dataset, {_mean_list('v')} AS m FROM finite GROUP BY dataset),
d AS (SELECT f.dataset, {_dist('f.v', 'm.m')} AS d2 FROM finite f JOIN means m ON f.dataset IS NOT DISTINCT FROM m.dataset)
SELECT dataset, count(*)::BIGINT AS n, avg(d2) AS mean_dist2, max(d2) AS max_dist2 FROM d GROUP BY dataset"""
)

CENTER_BY_DATASET_SQL = (
    "WITH"
    + USABLE_POINTS
    + f""",
means AS (SELECT dataset, {_mean_list('v')} AS m FROM finite GROUP BY dataset),
d AS (
  SELECT f.point_id, list_transform(range(1, {DIM + 1}), lambda i: f.v[i] - m.m[i]) AS x
  FROM finite f JOIN means m ON f.dataset IS NOT DISTINCT FROM m.dataset
)
SELECT point_id, (unnest(range(0, {DIM})))::INTEGER AS pos, unnest(x) AS x FROM d"""
)

VECTOR_COLUMNS_SQL = (
    "WITH"
    + USABLE_POINTS
    + f"\nSELECT point_id, (unnest(range(0, {DIM})))::INTEGER AS pos, unnest(v) AS x FROM usable"
)

DISTANCE_TO_CONSTANT_VECTOR_SQL = (
    "WITH"
    + USABLE_POINTS
    + f"\nSELECT point_id, {_dist('v', 'list_transform(range(1, ' + str(DIM + 1) + '), lambda i: 1.5::DOUBLE)')} AS dist2 FROM usable"
)

SCALE_VECTORS_SQL = (
    "WITH" + USABLE_POINTS + "\nSELECT point_id, list_transform(v, lambda x: x * 0.001::DOUBLE) AS v FROM usable"
)

VECTOR_VALIDATION_SQL = f"""
WITH p AS (SELECT DISTINCT ON (point_id) point_id, coords FROM points),
r AS (
  SELECT point_id, len(coords) AS n_elements,
         CASE WHEN coords IS NULL THEN 'null_vector'
              WHEN len(coords) < {DIM} THEN 'short_vector'
              WHEN list_count(coords[1:{DIM}]) < {DIM} THEN 'null_element'
              WHEN NOT {_finite('coords')} THEN 'non_finite'
              WHEN len(coords) > {DIM} THEN 'long_vector' END AS reason
  FROM p
)
SELECT point_id, reason, n_elements::INTEGER AS n_elements FROM r WHERE reason IS NOT NULL"""

EMBEDDING_CENTROIDS_BY_LABEL_SQL = f"""
WITH e AS (
  SELECT label, embedding[1:64]::DOUBLE[] AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) >= 64 AND list_count(embedding[1:64]) = 64
    AND {_finite('(embedding::DOUBLE[])', 64)}
)
SELECT label, count(*)::BIGINT AS n, {_mean_list('v', 64)} AS center FROM e GROUP BY label"""

# Java's split at single spaces (trailing empty fields dropped) and its double literal syntax.
_FIELDS = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
_JAVA_DOUBLE = (
    "^[+-]?(NaN|Infinity|(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    "|0[xX]([0-9a-fA-F]+\\.?|[0-9a-fA-F]*\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$"
)

VECTOR_LINE_CHECKS = f"""
WITH f AS (SELECT line_id, {_FIELDS} AS fields FROM vector_lines),
c AS (
  SELECT line_id, fields,
         list_filter(range(1, {DIM + 1}),
                     lambda i: len(fields) < i OR NOT regexp_full_match(fields[i], '{_JAVA_DOUBLE}'))[1] AS field
  FROM f
)
"""

READ_VECTORS_SQL = (
    VECTOR_LINE_CHECKS
    + f"""SELECT line_id,
       list_transform(fields[1:{DIM}], lambda x: TRY_CAST(regexp_replace(x, '[fFdD]$', '') AS DOUBLE)) AS v
FROM c WHERE field IS NULL"""
)

VECTOR_LINE_REJECTS_SQL = (
    VECTOR_LINE_CHECKS
    + """SELECT line_id, field::INTEGER AS field,
       CASE WHEN len(fields) < field THEN 'missing_field' ELSE 'bad_number' END AS reason
FROM c WHERE field IS NOT NULL"""
)

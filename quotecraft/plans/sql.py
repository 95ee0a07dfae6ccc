"""Shared fragments of the SQL statements of what the jobs return.

The SQL runs on DuckDB over views named like the tables. It is written for
clarity, not speed, and serves as an independent statement of each job's
result in the tests.
"""

from __future__ import annotations

from quotecraft.spec import OPTION_LEVELS, OPTIONS

LETTERS = ", ".join(f"'{c}'" for c in "abcdefghi")
CODE = f"CASE WHEN car_value IN ({LETTERS}) THEN CAST(strpos('abcdefghi', car_value) AS INTEGER) END"
OPTS = ", ".join(OPTIONS)
COUNTS = ",\n  ".join(
    f"count(*) FILTER (WHERE {o} = {v}) AS {o}_{v}" for o, levels in OPTION_LEVELS.items() for v in levels
)
COUNT_NAMES = ", ".join(f"{o}_{v}" for o, levels in OPTION_LEVELS.items() for v in levels)
ATTRS = (
    "group_size, homeowner, car_age, car_value, risk_factor, age_oldest, age_youngest, "
    "married_couple, C_previous, duration_previous"
)

# Both histories, distinct rows, cleaned: zero fills, coded car value; the car_value
# gaps take the mode of the training history.
CLEAN_TEMPLATE = """
coded AS (
  SELECT 'train' AS dataset, *, {code} AS code FROM (SELECT DISTINCT * FROM quotes_train)
  UNION ALL
  SELECT 'test' AS dataset, *, {code} AS code FROM (SELECT DISTINCT * FROM quotes_test)
),
car_mode AS ({car_mode}),
clean AS (
  SELECT dataset, customer_ID, shopping_pt, state, group_size, homeowner, car_age,
         CAST(coalesce(code, (SELECT code FROM car_mode)) AS INTEGER) AS car_value,
         risk_factor, age_oldest, age_youngest, married_couple,
         CAST(coalesce(C_previous, 0) AS INTEGER) AS C_previous,
         CAST(coalesce(duration_previous, 0) AS INTEGER) AS duration_previous,
         {opts}, cost
  FROM coded
)"""
TRAIN_MODE = (
    "SELECT code FROM coded WHERE dataset = 'train' AND code IS NOT NULL GROUP BY code ORDER BY count(*) DESC, code LIMIT 1"
)
CLEAN = CLEAN_TEMPLATE.format(code=CODE, opts=OPTS, car_mode=TRAIN_MODE)
CLEAN_FILL_5 = CLEAN_TEMPLATE.format(code=CODE, opts=OPTS, car_mode="SELECT 5 AS code")

# Customer rows of both cleaned histories: last quote's values, counts over all quotes.
CUSTOMERS_BODY = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, customer_ID ORDER BY shopping_pt DESC) AS rn FROM clean
),
counts AS (
  SELECT dataset, customer_ID,
  {COUNTS}
  FROM clean GROUP BY dataset, customer_ID
),
customers AS (
  SELECT r.dataset, r.customer_ID, r.state, r.shopping_pt, {", ".join("r." + a for a in ATTRS.split(", "))},
         {", ".join("c." + n for n in COUNT_NAMES.split(", "))},
         {", ".join("r." + o for o in OPTIONS)}, r.cost
  FROM ranked r JOIN counts c ON r.dataset = c.dataset AND r.customer_ID = c.customer_ID
  WHERE r.rn = 1
)"""
CUSTOMERS = f"{CLEAN},{CUSTOMERS_BODY}"
CUSTOMERS_FILL_5 = f"{CLEAN_FILL_5},{CUSTOMERS_BODY}"

# The last quote of each distinct training customer.
LAST_TRAIN = """
dq AS (SELECT DISTINCT * FROM quotes_train),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY shopping_pt DESC) AS rn FROM dq
  ) WHERE rn = 1
)"""


def split_flag(key: str = "customer_ID") -> str:
    """The seeded hash split in DuckDB: true for the 70% training part."""
    return f"(('0x' || substr(md5('12456:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 10000 < 7000)"


def least_squares() -> str:
    """CTEs solving ordinary least squares from a CTE ``d(x DOUBLE[], y DOUBLE)``.

    ``x`` holds 1.0 then the predictors. The normal equations are summed per
    (i, j) and solved by Gauss-Jordan elimination, one pivot per step of a
    recursive CTE; ``beta(coefs)`` holds the intercept and coefficients.
    """
    return """
e1 AS (SELECT x, y, unnest(range(1, len(x) + 1)) AS i FROM d),
e AS (SELECT i, unnest(range(1, len(x) + 2)) AS j, x, y FROM e1),
s AS (SELECT i, j, sum(CASE WHEN j <= len(x) THEN x[i] * x[j] ELSE x[i] * y END) AS v FROM e GROUP BY i, j),
rows_ AS (SELECT i, list(v ORDER BY j) AS r FROM s GROUP BY i),
m0 AS (SELECT list(r ORDER BY i) AS m FROM rows_),
gj(k, m) AS (
  SELECT 1, m FROM m0
  UNION ALL
  SELECT k + 1,
    list_transform(m, lambda r, i: CASE WHEN i = k
        THEN list_transform(r, lambda v: v / m[k][k])
        ELSE list_transform(r, lambda v, j: v - r[k] * m[k][j] / m[k][k]) END)
  FROM gj WHERE k <= len(m)
),
beta AS (SELECT list_transform(m, lambda r: r[-1]) AS coefs FROM gj WHERE k = len(m) + 1)"""


def multinomial_logit(rows_sql: str, iters: int = 12) -> str:
    """CTEs fitting a multinomial logit by maximum likelihood with ``iters`` Newton steps.

    ``rows_sql`` yields weighted rows (h, m, a, g, cls, n): the four
    predictors, the class and a count. Class ``cl.classes[1]`` is the
    reference; ``fit(theta)`` holds, per other class, the intercept and four
    coefficients. Each step builds the gradient and Hessian by aggregation and
    solves for the step with the same Gauss-Jordan recursion as least squares.
    Newton steps do not depend on the scale of the predictors, so no
    standardization is needed.
    """
    parts = [f"""w AS ({rows_sql}),
cl AS (SELECT list(cls ORDER BY cls) AS classes FROM (SELECT DISTINCT cls FROM w)),
wz AS (SELECT [1.0, CAST(h AS DOUBLE), CAST(m AS DOUBLE), CAST(a AS DOUBLE), CAST(g AS DOUBLE)] AS z,
              list_position(cl.classes, cls) AS y, CAST(n AS DOUBLE) AS n, len(cl.classes) AS nk FROM w, cl),
th0 AS (SELECT list_transform(range(1, 5 * (max(nk) - 1) + 1), lambda i: 0.0) AS theta FROM wz)"""]
    for t in range(1, iters + 1):
        prev = f"th{t-1}"
        parts.append(f"""p{t} AS (
  SELECT z, y, n, nk, list_transform(ex, lambda v: v / list_sum(ex)) AS pr FROM (
    SELECT z, y, n, nk, list_transform(e, lambda v: exp(v - list_max(e))) AS ex FROM (
      SELECT z, y, n, nk, list_concat([0.0], list_transform(range(1, nk), lambda k: list_dot_product({prev}.theta[5 * (k - 1) + 1 : 5 * k], z))) AS e
      FROM wz, {prev}))),
q{t} AS (SELECT z, y, n, pr, unnest(range(1, 5 * (nk - 1) + 1)) AS i, nk FROM p{t}),
e{t} AS (SELECT i, unnest(range(1, 5 * (nk - 1) + 2)) AS j, z, y, n, pr, nk FROM q{t}),
s{t} AS (SELECT i, j, sum(CASE
    WHEN j <= 5 * (nk - 1) THEN
      n * pr[(i - 1) // 5 + 2] * (CASE WHEN (i - 1) // 5 = (j - 1) // 5 THEN 1.0 ELSE 0.0 END - pr[(j - 1) // 5 + 2])
        * z[(i - 1) % 5 + 1] * z[(j - 1) % 5 + 1]
    ELSE n * (CASE WHEN y = (i - 1) // 5 + 2 THEN 1.0 ELSE 0.0 END - pr[(i - 1) // 5 + 2]) * z[(i - 1) % 5 + 1]
  END) AS v FROM e{t} GROUP BY i, j),
r{t} AS (SELECT i, list(v ORDER BY j) AS r FROM s{t} GROUP BY i),
m{t} AS (SELECT list(r ORDER BY i) AS m FROM r{t}),
gj{t}(k, m) AS (
  SELECT 1, m FROM m{t}
  UNION ALL
  SELECT k + 1, list_transform(m, lambda r, i: CASE WHEN i = k
        THEN list_transform(r, lambda v: v / m[k][k])
        ELSE list_transform(r, lambda v, j: v - r[k] * m[k][j] / m[k][k]) END)
  FROM gj{t} WHERE k <= len(m)
),
th{t} AS (SELECT list_transform(range(1, len({prev}.theta) + 1), lambda i: {prev}.theta[i] + gj{t}.m[i][-1]) AS theta
          FROM {prev}, gj{t} WHERE gj{t}.k = len(gj{t}.m) + 1)""")
    return ",\n".join(parts) + f",\nfit AS (SELECT theta FROM th{iters})"


def logit_probabilities(combos: str) -> str:
    """CTE ``probs(h, m, a, g, pr)``: fitted class probabilities for the rows of CTE ``combos(h, m, a, g)``."""
    return f"""probs AS (
  SELECT h, m, a, g, list_transform(ex, lambda v: v / list_sum(ex)) AS pr FROM (
    SELECT h, m, a, g, list_transform(e, lambda v: exp(v - list_max(e))) AS ex FROM (
      SELECT h, m, a, g, list_concat([0.0], list_transform(range(1, len(cl.classes)),
        lambda k: list_dot_product(fit.theta[5 * (k - 1) + 1 : 5 * k],
          [1.0, CAST(h AS DOUBLE), CAST(m AS DOUBLE), CAST(a AS DOUBLE), CAST(g AS DOUBLE)]))) AS e
      FROM {combos}, fit, cl)))"""

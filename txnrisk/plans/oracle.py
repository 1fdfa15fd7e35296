"""Shared SQL fragments for the reference SQL of the query modules.

The reference SQL states, in plain SQL over the raw tables (``vehicles``,
``merchants``, ``txns``, ``txn_drops``, ``score_model``), what a query
returns with its default parameters; the tests run it in DuckDB and
compare.  These fragments build the clean tables and the enriched view.
"""

# The enriched view, of a payment t and its merchant m.
VIEW_COLUMNS = """t.txn_id, t.txn_ts, t.vehicle_id, t.merchant_id, m.merchant_name, m.category, t.channel, t.amount,
         t.latitude AS t_lat, t.longitude AS t_lon, m.latitude AS m_lat, m.longitude AS m_lon,
         CAST(extract(hour FROM t.txn_ts) AS INTEGER) AS hour,
         CAST(extract(dow FROM t.txn_ts) AS INTEGER) AS dow,
         ln(CAST(t.amount + 1 AS DOUBLE)) AS log_amount,
         sqrt((t.latitude - m.latitude) * (t.latitude - m.latitude)
              + (t.longitude - m.longitude) * (t.longitude - m.longitude)) AS geo_delta,
         t.is_fraud"""

CLEAN_CTES = f"""
v_one AS (
  SELECT vehicle_id FROM (SELECT DISTINCT * FROM vehicles) GROUP BY vehicle_id HAVING count(*) = 1
),
clean_vehicles AS (
  SELECT DISTINCT v.vehicle_id, v.make, v.model, v.year AS model_year
  FROM vehicles v JOIN v_one USING (vehicle_id)
  WHERE length(v.vehicle_id) <= 10 AND v.make IS NOT NULL AND v.make <> ''
    AND v.model IS NOT NULL AND v.model <> '' AND v.year BETWEEN 1900 AND 2027
),
m_one AS (
  SELECT merchant_id FROM (SELECT DISTINCT * FROM merchants) GROUP BY merchant_id HAVING count(*) = 1
),
clean_merchants AS (
  SELECT DISTINCT m.merchant_id, m.name AS merchant_name, m.category, m.latitude, m.longitude
  FROM merchants m JOIN m_one USING (merchant_id)
  WHERE length(m.merchant_id) <= 9 AND m.name IS NOT NULL AND m.name <> ''
    AND m.category IN ('CarWash', 'Food', 'Fuel', 'Groceries', 'Maintenance', 'Parking', 'Tolls')
    AND m.latitude IS NOT NULL AND NOT isnan(m.latitude)
    AND m.longitude IS NOT NULL AND NOT isnan(m.longitude)
),
t_one AS (
  SELECT txn_id FROM (SELECT DISTINCT * FROM txns) GROUP BY txn_id HAVING count(*) = 1
),
clean_transactions AS (
  SELECT DISTINCT t.txn_id, t.vehicle_id, t.merchant_id, t.txn_ts, t.amount, t.latitude, t.longitude,
         t.channel, coalesce(t.is_fraud, false) AS is_fraud
  FROM txns t JOIN t_one USING (txn_id)
  WHERE length(t.txn_id) <= 12 AND t.vehicle_id IS NOT NULL AND t.merchant_id IS NOT NULL
    AND t.txn_ts IS NOT NULL AND t.amount IS NOT NULL
    AND t.latitude IS NOT NULL AND NOT isnan(t.latitude)
    AND t.longitude IS NOT NULL AND NOT isnan(t.longitude)
    AND t.amount > 0 AND t.channel IN ('card_present', 'in_app', 'web')
    AND t.vehicle_id IN (SELECT vehicle_id FROM clean_vehicles)
    AND t.merchant_id IN (SELECT merchant_id FROM clean_merchants)
),
feature_view AS (
  SELECT {VIEW_COLUMNS}
  FROM clean_transactions t JOIN clean_merchants m USING (merchant_id)
)
"""

SCORE_CTES = """
model AS (SELECT DISTINCT * FROM score_model),
scores AS (
  SELECT f.txn_id, any_value(mo.model_id) AS model_id,
         1.0 / (1.0 + exp(-sum(mo.weight * CASE
             WHEN mo.term = 'intercept' THEN 1.0
             WHEN mo.term IN ('log_amount', 'hour', 'dow', 'geo_delta') THEN
               CASE WHEN mo.scale = 0 THEN 0.0 ELSE (CASE mo.term
                 WHEN 'log_amount' THEN f.log_amount WHEN 'hour' THEN CAST(f.hour AS DOUBLE)
                 WHEN 'dow' THEN CAST(f.dow AS DOUBLE) ELSE f.geo_delta END - mo.center) / mo.scale END
             WHEN mo.term = 'channel' THEN CASE WHEN f.channel = mo.level THEN 1.0 ELSE 0.0 END
             WHEN mo.term = 'category' THEN CASE WHEN f.category = mo.level THEN 1.0 ELSE 0.0 END
             ELSE 0.0 END))) AS proba
  FROM feature_view f CROSS JOIN model mo
  GROUP BY f.txn_id
),
scored AS (
  SELECT txn_id, model_id, proba, CASE WHEN proba >= 0.5 THEN 1 ELSE 0 END AS pred FROM scores
),
pairs AS (
  SELECT CAST(f.is_fraud AS INTEGER) AS label, s.proba FROM feature_view f JOIN scored s USING (txn_id)
)
"""


def with_clean(body: str, *extra: str) -> str:
    """``WITH <clean tables, view>[, extra ...] <body>``."""
    ctes = ",\n".join([CLEAN_CTES.strip(), *[e.strip() for e in extra]])
    return f"WITH {ctes}\n{body.strip()}\n"


def scores_over(view_name: str, threshold: float = 0.5) -> str:
    """The ``model``, ``scores`` and ``scored`` fragments over another view."""
    body = SCORE_CTES.split("pairs AS (")[0].rstrip().rstrip(",")
    return body.replace("FROM feature_view f CROSS JOIN", f"FROM {view_name} f CROSS JOIN").replace(
        "proba >= 0.5", f"proba >= {threshold}"
    )

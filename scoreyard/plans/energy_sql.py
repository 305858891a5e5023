"""DuckDB reference queries that give the expected results of the energy plans."""

from scoreyard.plans.inputs_sql import (
    ENERGY_MESSAGES,
    USABLE_READINGS,
    csv_lines,
    all_finite,
    parse_double,
    score_trees,
    tree_terms,
)

_LABELLED = f"{USABLE_READINGS} AND {all_finite('energy_consomme')}"
_SCORED_MESSAGES = score_trees(ENERGY_MESSAGES, "energy_trees")

TYPED_READINGS = f"""
SELECT line_id, cells[1] AS date_text, {parse_double("cells[2]")} AS lat, {parse_double("cells[3]")} AS lon,
    {parse_double("cells[4]")} AS energy_restante, {parse_double("cells[5]")} AS energy_consomme
FROM ({csv_lines("energy")})"""

FEATURE_VECTORS = f"""
SELECT date_text,
    CASE WHEN {all_finite("lat", "lon", "energy_restante")} THEN [lat, lon, energy_restante] END
        AS features,
    energy_consomme
FROM energy_readings"""

SCORED_READINGS = f"""
SELECT date_text, lat, lon, energy_restante, energy_consomme, prediction
FROM ({score_trees(USABLE_READINGS, "energy_trees")})"""

SCORED_MESSAGES = f"""
SELECT msg_id, date_text, energy_restante, prediction FROM ({_SCORED_MESSAGES})"""

BACKFILLED_SCORES = f"""
SELECT msg_id, sent_day, model_name, prediction FROM ({score_trees(ENERGY_MESSAGES, None)})
WHERE model_name = if(
    sent_day BETWEEN '2024-07-10' AND '2024-07-19', 'energy_trees', 'energy_trees_prior'
)"""

LATEST_SITE_FORECASTS = f"""
SELECT lat, lon, msg_id, sent_at, energy_restante, prediction,
    CASE WHEN prediction > 0 THEN energy_restante / prediction END AS days_left
FROM ({_SCORED_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY sent_at DESC, msg_id DESC) = 1"""

DAILY_ERRORS = f"""
SELECT sent_day, count(*) AS n_scored, count(miss) AS n_labelled, sqrt(avg(miss * miss)) AS rmse,
    avg(miss) AS bias
FROM (
    SELECT sent_day,
        CASE WHEN isfinite(energy_consomme) THEN prediction - energy_consomme END AS miss
    FROM ({_SCORED_MESSAGES})
) GROUP BY sent_day"""

MONTHLY_USE = rf"""
SELECT lat, lon, date_trunc('month', read_on)::DATE AS month_start, count(*) AS n_readings,
    count(DISTINCT read_on) AS n_days, sum(energy_consomme) AS actual_kwh,
    sum(prediction) AS predicted_kwh
FROM (
    SELECT *, try(make_date(2000 + date_text[7:8]::INT, date_text[4:5]::INT, date_text[1:2]::INT))
        AS read_on
    FROM ({score_trees(f"SELECT DISTINCT * FROM ({_LABELLED})", "energy_trees")})
    WHERE regexp_full_match(date_text, '\d\d-\d\d-\d\d|\d\d/\d\d/\d\d')
) WHERE read_on IS NOT NULL GROUP BY ALL"""

MODEL_ERRORS = f"""
SELECT model_name, count(miss) AS n_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    avg(miss) AS bias, 1 - avg(miss * miss) / nullif(var_pop(energy_consomme), 0) AS r2
FROM tree_models LEFT JOIN (
    SELECT *, prediction - energy_consomme AS miss FROM ({score_trees(_LABELLED, None)})
) USING (model_name) GROUP BY model_name"""

ERROR_BY_TREE_COUNT = f"""
WITH staged AS (
    SELECT *, sum(term) OVER (PARTITION BY lat, lon, energy_restante ORDER BY tree_no) AS so_far
    FROM ({tree_terms(_LABELLED, "energy_trees")})
), misses AS (
    SELECT tree_no + 1 AS n_trees, so_far - energy_consomme AS miss
    FROM staged JOIN ({_LABELLED}) USING (lat, lon, energy_restante)
), counts AS (
    SELECT generate_subscripts(tree_weights, 1)::INT AS n_trees
    FROM tree_models WHERE model_name = 'energy_trees'
)
SELECT n_trees, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM counts LEFT JOIN misses USING (n_trees) GROUP BY n_trees"""

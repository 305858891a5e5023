"""DuckDB reference queries for the expected results of the screening and consult plans."""

from scoreyard.plans.inputs_sql import (
    DIAGNOSED_BIOPSIES,
    MEASURE_FIELDS,
    MEASURES,
    to_utc,
    json_number,
    json_text,
    score_linear,
    messages,
    score_network,
    patient_messages,
)

_SCREENINGS = score_linear(patient_messages("screenings"), "biopsy_logistic")
_BOTH_TOPICS = patient_messages("screenings", "consults")
_TOWN = f"lower(trim(coalesce({json_text('ville')}, ''), ' ')) AS town"
_LOCATION = f"{json_text('lat')} || ',' || {json_text('lon')} AS location"
_CONSULT_TEXTS = (
    "nom_patient",
    "prenom_patient",
    "telephone_patient",
    "lat",
    "lon",
    "ville",
)

TYPED_CONSULTS = f"""
SELECT msg_id, doc IS NOT NULL AS readable,
    {", ".join(f"{json_number(key)} AS {name}" for name, key in MEASURE_FIELDS.items())},
    {json_text("user")} AS doctor,
    {", ".join(f"{json_text(key)} AS {key}" for key in _CONSULT_TEXTS)}
FROM ({messages("consults")})"""

SCORED_SCREENINGS = f"""
SELECT msg_id, {json_text("ville")} AS ville, margin, probability, prediction, {_LOCATION}
FROM ({_SCREENINGS})"""

SCORED_CONSULTS = f"""
SELECT msg_id, {json_text("user")} AS doctor, probability, prediction, {_LOCATION}
FROM ({score_network(patient_messages("consults"))})"""

MODEL_DISAGREEMENTS = f"""
SELECT msg_id, l.topic, l.probability AS logistic_probability, n.probability AS network_probability,
    if(l.prediction = 1, l.model_name, n.model_name) AS flagged_by
FROM ({score_linear(_BOTH_TOPICS, "biopsy_logistic")}) l
JOIN ({score_network(_BOTH_TOPICS)}) n USING (msg_id)
WHERE l.prediction != n.prediction"""

MEASURE_DRIFT = f"""
WITH both_sets AS (
    SELECT 0 AS live, {MEASURES} FROM ({DIAGNOSED_BIOPSIES})
    UNION ALL SELECT 1, {MEASURES} FROM ({patient_messages("screenings")})
), shares AS (
    SELECT *, sum(live) OVER up_to / nullif(sum(live) OVER whole, 0)
        - sum(1 - live) OVER up_to / nullif(sum(1 - live) OVER whole, 0) AS gap
    FROM (UNPIVOT both_sets ON {MEASURES} INTO NAME measure VALUE amount)
    WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY amount)
)
SELECT measure, count(*) FILTER (live = 0) AS n_history, count(*) FILTER (live = 1) AS n_live,
    avg(amount) FILTER (live = 0) AS history_mean, avg(amount) FILTER (live = 1) AS live_mean,
    max(abs(gap)) AS largest_gap
FROM (SELECT unnest({list(MEASURE_FIELDS)}) AS measure) LEFT JOIN shares USING (measure)
GROUP BY measure"""

EXACT_PATIENTS_BY_TOWN = f"""
SELECT town, count(*) AS n_screenings, count(DISTINCT patient) AS n_patients,
    count(DISTINCT patient) FILTER (prediction = 1) AS n_flagged
FROM (
    SELECT {_TOWN}, prediction,
        [{json_text("nom")}, {json_text("prenom")}, {json_text("dateNaiss")}] AS patient
    FROM ({_SCREENINGS})
)
WHERE list_count(patient) = 3 GROUP BY town"""

DAILY_POSITIVE_RATES = f"""
SELECT {_TOWN}, {to_utc("sent_at")}::DATE AS sent_day, count(*) AS n_screenings,
    sum(prediction)::BIGINT AS n_positive, avg(prediction) AS positive_rate,
    avg(probability) AS mean_probability
FROM ({_SCREENINGS}) GROUP BY ALL"""

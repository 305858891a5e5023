"""DuckDB reference queries for the expected results of the message log plans."""

from scoreyard.plans.inputs_sql import (
    ENERGY_MESSAGES,
    MEASURE_FIELDS,
    TRIP_MESSAGES,
    assign_clusters,
    all_finite,
    json_number,
    score_linear,
    messages,
    score_network,
    patient_messages,
    score_trees,
    with_json_doc,
)

_FEATURES = {
    "trips": ["lat", "lon"],
    "energy": ["lat", "lon", "Energy_restante"],
    "screenings": list(MEASURE_FIELDS.values()),
    "consults": list(MEASURE_FIELDS.values()),
}
_PATIENT_FIELDS = ["nom_patient", "prenom_patient", "telephone_patient"]
_OTHER_FIELDS = {
    "trips": ["dt", "base"],
    "energy": ["Date", "Energy_consomme"],
    "screenings": ["ville", "nom", "prenom", "dateNaiss", "lat", "lon"],
    "consults": ["user", *_PATIENT_FIELDS, "lat", "lon", "ville"],
    "reviews": ["_id", "overall", "summary", "reviewText"],
}
_IS_KNOWN_FIELD = " OR ".join(
    f"(topic = '{topic}' AND field_name IN {_FEATURES.get(topic, []) + other_fields})"
    for topic, other_fields in _OTHER_FIELDS.items()
)
_FIRST_BAD_FEATURE = " ".join(
    f"WHEN topic = '{topic}' AND NOT {all_finite(json_number(name))} THEN '{name}'"
    for topic, feature_names in _FEATURES.items()
    for name in feature_names
)

FIELD_USAGE = f"""
SELECT topic, field_name, {_IS_KNOWN_FIELD} AS in_schema, count(*) AS n_messages,
    min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM ({messages()}))
GROUP BY topic, field_name"""

OFFSET_PROGRESS = """
SELECT topic, partition_no, count(*) AS n_messages, min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS next_offset, next_offset - first_offset - n_messages AS n_skipped,
    count(*) FILTER (epoch_us(latest_before) - epoch_us(sent_at) > 3600e6) AS n_late
FROM (
    SELECT *, max(sent_at) OVER (
        PARTITION BY topic, partition_no ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_before
    FROM topic_messages
) GROUP BY topic, partition_no"""

REJECTED_MESSAGES = f"""
SELECT msg_id, topic, partition_no, msg_offset,
    if(doc IS NULL, 'unreadable', 'bad_feature') AS reason,
    CASE WHEN doc IS NULL THEN NULL {_FIRST_BAD_FEATURE} END AS feature
FROM ({messages(*_FEATURES)}) WHERE doc IS NULL OR feature IS NOT NULL"""

MESSAGES_AFTER_BACKLOG = f"""
SELECT msg_id, partition_no, msg_offset, sent_at,
    {json_number("Energy_restante")} AS energy_restante
FROM ({messages("energy")})
QUALIFY bool_or(sent_at >= TIMESTAMPTZ '2024-07-16 00:00:00Z')
    OVER (PARTITION BY partition_no ORDER BY msg_offset)"""

DEDUPLICATED_MESSAGES = """
SELECT topic, sent_at, md5(payload) AS payload_md5, min(msg_id) AS msg_id
FROM topic_messages GROUP BY topic, sent_at, payload"""

PREDICTIONS_OF_ALL_TOPICS = " UNION ALL ".join(
    f"SELECT msg_id, topic, model_name, {prediction_col}::DOUBLE AS prediction FROM ({scoring_query})"
    for prediction_col, scoring_query in [
        ("cluster_no", assign_clusters(TRIP_MESSAGES, "trips_k4")),
        ("prediction", score_trees(ENERGY_MESSAGES, "energy_trees")),
        ("prediction", score_linear(patient_messages("screenings"), "biopsy_logistic")),
        ("prediction", score_network(patient_messages("consults"))),
    ]
)

COMPLETE_TRIP_DELIVERY = f"""
SELECT topic, partition_no, count(*) AS n_received,
    count(*) FILTER ({all_finite(json_number("lat"), json_number("lon"))}) AS n_answered,
    n_received - n_answered AS n_rejected, 0::BIGINT AS n_missing, 0::BIGINT AS n_repeated,
    NULL::BIGINT AS first_missing
FROM ({messages("trips")}) GROUP BY topic, partition_no"""

REPAIRED_RESULTS = f"""
WITH answers AS (
    SELECT source_msg_id AS msg_id, source_topic AS topic, result_id,
        {json_number("prediction")} AS published
    FROM ({with_json_doc("result_messages")}) WHERE outcome = 'scored' AND {all_finite("published")}
    QUALIFY row_number() OVER (PARTITION BY msg_id, topic ORDER BY published_at, result_id) = 1
)
SELECT msg_id, topic,
    CASE WHEN result_id IS NOT NULL THEN 'kept' WHEN prediction IS NOT NULL THEN 'rescored'
        ELSE 'rejected' END AS status,
    result_id, coalesce(published, prediction) AS prediction
FROM topic_messages LEFT JOIN answers USING (msg_id, topic)
    LEFT JOIN ({PREDICTIONS_OF_ALL_TOPICS}) USING (msg_id, topic)
WHERE topic IN {list(_FEATURES)}"""

ZONES_OF_ALL_TRIP_MESSAGES = f"""
SELECT msg_id, partition_no, msg_offset, cluster_no
FROM topic_messages LEFT JOIN ({assign_clusters(TRIP_MESSAGES, "trips_k4")}) USING (msg_id, topic)
WHERE topic = 'trips'
"""

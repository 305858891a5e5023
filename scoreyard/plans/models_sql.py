"""DuckDB reference queries that give the expected results of the model store plans."""

from scoreyard.plans.inputs_sql import (
    DIAGNOSED_BIOPSIES,
    ENERGY_MESSAGES,
    LOCATED_TRIPS,
    TRIP_MESSAGES,
    USABLE_READINGS,
    assign_clusters,
    score_linear,
    score_network,
    patient_messages,
    score_trees,
)

_SCREENINGS = patient_messages("screenings")
_CONSULTS = patient_messages("consults")

MEAN_SCORE_BY_SLOT = f"""
SELECT 'clusters' AS slot, 'trips_k20' AS model_name, count(*) AS n_rows,
    avg(cluster_no) AS mean_score
FROM ({assign_clusters(LOCATED_TRIPS, "trips_k20")})
UNION ALL SELECT 'logistic', 'biopsy_logistic', count(*), avg(probability)
FROM ({score_linear(DIAGNOSED_BIOPSIES, "biopsy_logistic")})
UNION ALL SELECT 'network', 'biopsy_network', count(*), avg(probability)
FROM ({score_network(DIAGNOSED_BIOPSIES)})
UNION ALL SELECT 'trees', 'energy_trees', count(*), avg(prediction)
FROM ({score_trees(USABLE_READINGS, "energy_trees")})"""

SCORES_OF_EXPORTED_MODELS = " UNION ALL ".join(
    f"""SELECT msg_id, topic, model_name, {prediction}::DOUBLE AS prediction,
        {probability}::DOUBLE AS probability FROM ({scored_query})"""
    for prediction, probability, scored_query in [
        ("cluster_no", "NULL", assign_clusters(TRIP_MESSAGES, "trips_k20")),
        ("prediction", "NULL", score_trees(ENERGY_MESSAGES, "energy_trees")),
        ("prediction", "probability", score_linear(_SCREENINGS, "biopsy_logistic")),
        ("prediction", "probability", score_network(_CONSULTS)),
    ]
)

"""DuckDB reference queries for the expected results of the review plans."""

from scoreyard.plans.inputs_sql import (
    classifier_metrics,
    json_number,
    json_text,
    messages,
    score_sentiment,
)

_SCORED = score_sentiment("SELECT * FROM reviews")

_LATEST_MESSAGES = f"""
SELECT {json_text("_id")} AS review_key, msg_id, {json_number("overall")} AS overall,
    {json_text("summary")} AS summary, {json_text("reviewText")} AS review_text
FROM ({messages("reviews")}) WHERE review_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_key ORDER BY sent_at DESC, msg_id DESC) = 1"""

_UPSERTED_REVIEWS = f"""
WITH latest AS ({_LATEST_MESSAGES})
SELECT *, 'kept' AS origin FROM reviews ANTI JOIN latest USING (review_key)
UNION ALL BY NAME SELECT *, 'updated' AS origin FROM latest SEMI JOIN reviews USING (review_key)
UNION ALL BY NAME SELECT *, 'inserted' AS origin FROM latest ANTI JOIN reviews USING (review_key)"""

PUBLISHED_LINES = (
    "SELECT line_id, 'reviews' AS topic, line_text AS value FROM review_lines"
)

LATEST_SCORED_MESSAGES = f"""
SELECT review_key, msg_id, overall, summary, review_text, label, probability, prediction
FROM ({score_sentiment(_LATEST_MESSAGES)})"""

MERGED_REVIEWS = f"""
SELECT review_key, origin, overall, summary, prediction
FROM ({score_sentiment(_UPSERTED_REVIEWS)})"""

FIRST_SCORED_REVIEWS = f"""
SELECT review_key, overall, summary, review_text, label, prediction FROM ({_SCORED})
ORDER BY review_key LIMIT 5"""

FIRST_FIVE_STAR_REVIEWS = f"""
SELECT review_key, prediction, summary FROM ({_SCORED})
WHERE overall = 5 AND contains(review_key, 'PX7Q4K2Z') ORDER BY review_key LIMIT 5"""

FIRST_TRUE_NEGATIVES = f"""
SELECT review_key, summary, review_text FROM ({_SCORED})
WHERE prediction = 0 AND label = 0 ORDER BY review_key LIMIT 5"""

SENTIMENT_BY_PRODUCT = f"""
SELECT split_part(review_key, '_', 1) AS product, count(*) AS n_reviews,
    count(*) FILTER (prediction = 1) AS n_favourable, count(label) AS n_rated,
    avg(overall) FILTER (label IS NOT NULL) AS mean_stars,
    count(*) FILTER (prediction = label) AS n_agreeing
FROM ({_SCORED}) GROUP BY product"""

SENTIMENT_QUALITY = classifier_metrics(
    f"SELECT * FROM ({_SCORED}) WHERE label IS NOT NULL", ["review_sentiment"], "label"
)

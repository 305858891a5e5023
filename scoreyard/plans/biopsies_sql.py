"""DuckDB reference queries that give the expected results of the biopsy plans."""

from scoreyard.plans.inputs_sql import (
    DIAGNOSED_BIOPSIES,
    MEASURE_FIELDS,
    MEASURES,
    classifier_metrics,
    csv_lines,
    score_linear,
    score_network,
    parse_double,
    parse_bigint,
)

_NUMBER_CELLS = ", ".join(
    f"{parse_double(f'cells[{position}]')} AS {name}"
    for position, name in enumerate([*MEASURE_FIELDS, "class_code"], start=2)
)
_LOGISTIC = score_linear(DIAGNOSED_BIOPSIES, "biopsy_logistic")
_NETWORK = score_network(DIAGNOSED_BIOPSIES)
_ALL_MODELS = " UNION ALL ".join(
    f"SELECT model_name, malignant, margin, probability, prediction FROM ({scored_query})"
    for scored_query in (
        _LOGISTIC,
        score_linear(DIAGNOSED_BIOPSIES, "biopsy_logistic_prior"),
        _NETWORK,
    )
)

TYPED_BIOPSIES = f"""
SELECT line_id, {parse_bigint("cells[1]")} AS sample_id, {_NUMBER_CELLS}
FROM ({csv_lines("biopsies")}) WHERE line_no != 1"""

INFERRED_COLUMN_TYPES = f"""
WITH all_cells AS (
    SELECT file_name, line_no, generate_subscripts(cells, 1)::INT AS column_no,
        unnest(cells) AS cell
    FROM ({csv_lines("biopsies")})
), headers AS (
    SELECT file_name, column_no, cell AS column_name FROM all_cells WHERE line_no = 1
), readings AS (
    SELECT file_name, column_no, cell, {parse_bigint("cell")} AS whole, {parse_double("cell")} AS decimal
    FROM all_cells WHERE line_no != 1
)
SELECT file_name, column_no, column_name,
    CASE count(cell) WHEN 0 THEN 'string' WHEN count(try_cast(whole AS INT)) THEN 'int'
        WHEN count(whole) THEN 'bigint' WHEN count(decimal) THEN 'double' ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_values
FROM headers LEFT JOIN readings USING (file_name, column_no) GROUP BY ALL"""

TRAINING_SET = f"""
SELECT {MEASURES}, malignant, if(avg(malignant) OVER () > 0.5, 1 - malignant, malignant) AS label
FROM ({DIAGNOSED_BIOPSIES})"""

SPLIT_BY_SAMPLE = """
SELECT sample_id, class_code,
    (('0x' || md5(sample_id::VARCHAR)[1:8])::BIGINT % 10000)::INT AS bucket,
    CASE WHEN bucket < 7000 THEN 'train' WHEN bucket >= 7000 THEN 'test' END AS split
FROM biopsies"""

MEASURE_MOMENTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS measure, count(*) AS n_rows, avg({name}) AS mean,
        stddev_samp({name}) AS std_dev, min({name}) AS min_value, max({name}) AS max_value,
        nullif(corr({name}, malignant), 'NaN') AS correlation
    FROM ({DIAGNOSED_BIOPSIES})""" for name in MEASURE_FIELDS)

LOGISTIC_SCORES = f"""
SELECT sample_id, class_code, margin, probability, prediction FROM ({_LOGISTIC})"""

NETWORK_SCORES = f"""
SELECT sample_id, class_code, raw_0, raw_1, probability, prediction FROM ({_NETWORK})"""

MODEL_QUALITY = classifier_metrics(
    _ALL_MODELS, ["biopsy_logistic", "biopsy_logistic_prior", "biopsy_network"]
)

ROC_CURVE = f"""
SELECT threshold_pct::INT AS threshold_pct,
    count(*) FILTER (probability > threshold_pct / 100 AND malignant = 1) AS true_pos,
    count(*) FILTER (probability > threshold_pct / 100 AND malignant = 0) AS false_pos,
    true_pos / nullif(sum(malignant), 0) AS true_pos_rate,
    false_pos / nullif(sum(1 - malignant), 0) AS false_pos_rate,
    true_pos / nullif(true_pos + false_pos, 0) AS flagged_precision
FROM range(1, 100) t(threshold_pct) LEFT JOIN ({_LOGISTIC}) ON true GROUP BY t.threshold_pct"""

CALIBRATION_BANDS = f"""
SELECT model_name, least(floor(10 * probability), 9)::INT AS band, count(*) AS n_rows,
    avg(probability) AS mean_probability, avg(malignant) AS malignant_share
FROM ({_ALL_MODELS}) GROUP BY ALL"""

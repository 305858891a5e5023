"""DuckDB SQL builders for CSV/JSON parsing and model scoring, used by the reference queries.

They share no code with the Spark jobs and favour simplicity over performance: models are joined
to the input rows, and trees are traversed with a recursive CTE.
"""

from __future__ import annotations

MEASURE_FIELDS = {
    "thickness": "thickness",
    "cell_size": "size",
    "shape": "shape",
    "madh": "madh",
    "epsize": "epsize",
    "bnuc": "bnuc",
    "bchrom": "bchrom",
    "nnuc": "nNuc",
    "mit": "mit",
}
MEASURES = ", ".join(MEASURE_FIELDS)

_TIME = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_JSON_ATOM = r'[^{}"]|"(?:[^"\\]|\\.)*"'
_JSON_OBJECT = (
    rf"\{{(?:{_JSON_ATOM}|\{{(?:{_JSON_ATOM}|\{{(?:{_JSON_ATOM})*\}})*\}})*\}}"
)


def all_finite(*exprs: str) -> str:
    """Return a SQL predicate that is true when no expression is null, NaN or infinite."""
    return " AND ".join(f"coalesce(isfinite({expr}), false)" for expr in exprs)


def parse_double(expr: str) -> str:
    """Return a SQL expression that parses a CSV field as a double."""
    pattern = r" *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def parse_bigint(expr: str) -> str:
    """Return a SQL expression that parses a CSV field as a bigint."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


def parse_timestamp(expr: str) -> str:
    """Return a SQL expression that parses a CSV field or JSON string as a timestamp."""
    return rf"""try_cast(CASE
        WHEN regexp_full_match({expr}, '{_TIME}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{_TIME}(Z|[+-]\d\d(:?\d\d)?)') THEN {expr}
    END AS TIMESTAMPTZ)"""


def to_utc(expr: str) -> str:
    """Return a SQL expression that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({expr}))"


def csv_lines(feed: str) -> str:
    """Return a query that splits a feed's non-blank lines into `cells`; empty fields are null."""
    return f"""
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c), '')
    ) AS cells
    FROM csv_lines WHERE feed = '{feed}' AND trim(line_text, ' ') != ''"""


def messages(*topics: str) -> str:
    """Return a query for messages in `topics` (default: all), with a nullable JSON `doc` column."""
    predicate = f"topic IN {list(topics)}" if topics else "true"
    return with_json_doc("topic_messages", predicate)


def with_json_doc(table: str, predicate: str = "true") -> str:
    """Return a query that adds each matching row's leading JSON payload object, if any, as `doc`."""
    return rf"""
    SELECT * EXCLUDE (head), if(json_valid(head), head, NULL)::JSON AS doc
    FROM (
        SELECT *, regexp_extract(try(decode(payload)), '^\s*{_JSON_OBJECT}') AS head
        FROM {table} WHERE {predicate}
    )"""


def json_text(key: str) -> str:
    """Return a SQL expression that extracts a string field from `doc`."""
    return f"json_extract_string(doc, '$.{key}')"


def json_number(key: str) -> str:
    """Return a SQL expression that extracts a numeric field from `doc` as a double."""
    return f"""CASE WHEN json_type(doc, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR {json_text(key)} IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast({json_text(key)} AS DOUBLE) END"""


def assign_clusters(query: str, model_name: str | None) -> str:
    """Return a query that adds `cluster_no` and squared distance `d2` for one or all models."""
    predicate = f"model_name = '{model_name}'" if model_name else "true"
    return f"""
    SELECT * EXCLUDE (gaps), list_min(gaps) AS d2, (list_position(gaps, d2) - 1)::INT AS cluster_no
    FROM (
        SELECT r.*, model_name, list_transform(
            centres, lambda c: (lat - c[1]) * (lat - c[1]) + (lon - c[2]) * (lon - c[2])
        ) AS gaps
        FROM ({query}) r JOIN cluster_models ON {predicate}
    )"""


def score_linear(query: str, model_name: str) -> str:
    """Return a query that applies a linear model to the nine biopsy features."""
    return _with_binary_prediction(f"""
    SELECT r.*, model_name, intercept + list_dot_product(weights, [{MEASURES}]) AS margin
    FROM ({query}) r JOIN linear_models ON model_name = '{model_name}'""")


def score_network(query: str) -> str:
    """Return a query that applies the 9-5-12-2 neural network to the nine biopsy features."""

    def dense_layer(inputs: str, offset: int, n_in: int, n_out: int) -> str:
        term = f"{inputs}[i + 1] * weights[{offset} + i * {n_out} + o + 1]"
        bias = f"weights[{offset + n_in * n_out} + o + 1]"
        return f"[list_sum([{term} FOR i IN range({n_in})]) + {bias} FOR o IN range({n_out})]"

    return _with_binary_prediction(f"""
    WITH inputs AS (
        SELECT r.*, model_name, weights, [{MEASURES}] AS x
        FROM ({query}) r JOIN network_models ON model_name = 'biopsy_network'
    ), first_layer AS (
        SELECT *, [1 / (1 + exp(-z)) FOR z IN {dense_layer("x", 0, 9, 5)}] AS h1 FROM inputs
    ), second_layer AS (
        SELECT *, [1 / (1 + exp(-z)) FOR z IN {dense_layer("h1", 50, 5, 12)}] AS h2 FROM first_layer
    ), outputs AS (
        SELECT *, {dense_layer("h2", 122, 12, 2)} AS raw FROM second_layer
    )
    SELECT * EXCLUDE (weights, x, h1, h2, raw), raw[1] AS raw_0, raw[2] AS raw_1,
        raw[2] - raw[1] AS margin
    FROM outputs""")


def score_sentiment(query: str) -> str:
    """Return a query that scores review sentiment and derives `label` from the star rating."""
    tokens = "regexp_extract_all(concat_ws(' ', summary, review_text), '[A-Za-z]+')"
    token_weights = (
        f"[weights[list_position(features, lower(word))] FOR word IN {tokens}]"
    )
    return _with_binary_prediction(f"""
    SELECT r.*, model_name, CASE WHEN isfinite(overall) THEN (overall >= 4)::DOUBLE END AS label,
        intercept + coalesce(list_sum({token_weights}), 0) AS margin
    FROM ({query}) r JOIN linear_models ON model_name = 'review_sentiment'""")


def tree_terms(query: str, model_name: str | None) -> str:
    """Return a query for the weighted leaf value (`term`) per distinct input, model and tree."""
    predicate = f"model_name = '{model_name}'" if model_name else "true"
    return f"""
    WITH RECURSIVE tree_nodes AS (
        SELECT model_name, n.*, tree_weights[n.tree_no + 1] AS tree_weight
        FROM (SELECT model_name, tree_weights, unnest(nodes) AS n FROM tree_models WHERE {predicate})
    ), walk AS (
        SELECT lat, lon, energy_restante, model_name, tree_no, node_no
        FROM (SELECT DISTINCT lat, lon, energy_restante FROM ({query}))
        JOIN tree_nodes ON node_no = 0
        UNION ALL
        SELECT lat, lon, energy_restante, model_name, tree_no,
            if([lat, lon, energy_restante][feature_no + 1] <= threshold, left_no, right_no)
        FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE left_no IS NOT NULL
    )
    SELECT lat, lon, energy_restante, model_name, tree_no, tree_weight * leaf_value AS term
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE left_no IS NULL"""


def score_trees(query: str, model_name: str | None) -> str:
    """Return a query that adds `prediction` for one or all tree models."""
    return f"""
    SELECT * FROM ({query}) JOIN (
        SELECT lat, lon, energy_restante, model_name, sum(term) AS prediction
        FROM ({tree_terms(query, model_name)}) GROUP BY ALL
    ) USING (lat, lon, energy_restante)"""


def patient_messages(*topics: str) -> str:
    """Return a query for messages in `topics` whose nine biopsy features are all finite."""
    feature_exprs = ", ".join(
        f"{json_number(key)} AS {name}" for name, key in MEASURE_FIELDS.items()
    )
    return f"SELECT *, {feature_exprs} FROM ({messages(*topics)}) WHERE {all_finite(*MEASURE_FIELDS)}"


def classifier_metrics(
    scored_query: str, model_names: list[str], label_col: str = "malignant"
) -> str:
    """Return a query for each model's confusion matrix, accuracy, log loss and rank-sum AUC."""
    return f"""
    WITH ranked AS (
        SELECT *, {label_col} AS truth, rank() OVER (PARTITION BY model_name ORDER BY margin)
            + (count(*) OVER (PARTITION BY model_name, margin) - 1) / 2 AS mid_rank
        FROM ({scored_query})
    ), totals AS (
        SELECT model_name,
            count(*) FILTER (prediction = 1 AND truth = 1) AS true_pos,
            count(*) FILTER (prediction = 1 AND truth = 0) AS false_pos,
            count(*) FILTER (prediction = 0 AND truth = 0) AS true_neg,
            count(*) FILTER (prediction = 0 AND truth = 1) AS false_neg,
            avg((prediction = truth)::DOUBLE) AS accuracy,
            avg(ln(1 + exp(-abs(margin))) + if(prediction = truth, 0, abs(margin))) AS log_loss,
            sum(mid_rank * truth) AS rank_sum, sum(truth) AS p, sum(1 - truth) AS n
        FROM (SELECT unnest({model_names}) AS model_name) LEFT JOIN ranked USING (model_name)
        GROUP BY model_name
    )
    SELECT * EXCLUDE (rank_sum, p, n), (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) AS auc
    FROM totals"""


def _with_binary_prediction(query: str) -> str:
    return f"""
    SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
    FROM ({query})"""


LOCATED_TRIPS = f"SELECT * FROM trips WHERE {all_finite('lat', 'lon')}"

DIAGNOSED_BIOPSIES = f"""
SELECT * FROM (
    SELECT sample_id, class_code, thickness::DOUBLE AS thickness, cell_size::DOUBLE AS cell_size,
        shape::DOUBLE AS shape, madh::DOUBLE AS madh, epsize::DOUBLE AS epsize,
        {parse_double("bnuc")} AS bnuc, bchrom::DOUBLE AS bchrom, nnuc::DOUBLE AS nnuc,
        mit::DOUBLE AS mit, (class_code IS DISTINCT FROM 2)::DOUBLE AS malignant
    FROM biopsies
) WHERE {all_finite(*MEASURE_FIELDS)}"""

USABLE_READINGS = (
    f"SELECT * FROM energy_readings WHERE {all_finite('lat', 'lon', 'energy_restante')}"
)

TRIP_MESSAGES = f"""
SELECT msg_id, topic, {parse_timestamp(json_text("dt"))} AS dt, {json_number("lat")} AS lat,
    {json_number("lon")} AS lon, {json_text("base")} AS base
FROM ({messages("trips")}) WHERE {all_finite("lat", "lon")}"""

ENERGY_MESSAGES = f"""
SELECT msg_id, topic, sent_at, {to_utc("sent_at")}::DATE AS sent_day,
    {json_text("Date")} AS date_text, {json_number("lat")} AS lat, {json_number("lon")} AS lon,
    {json_number("Energy_restante")} AS energy_restante,
    {json_number("Energy_consomme")} AS energy_consomme
FROM ({messages("energy")}) WHERE {all_finite("lat", "lon", "energy_restante")}"""

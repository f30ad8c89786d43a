"""Shared fragments for the ``*_SQL`` statements. Timestamps are timezone-naive UTC."""

SIX_GRAINS = "['second', 'minute', 'hour', 'day', 'month', 'year']"

STATISTICS = """max(measure) AS maximum_measure, round(avg(measure), 3) AS mean_measure,
    min(measure) AS minimum_measure"""

NODE_COLUMNS = """nullif(split_part(topic, '/', 2), '') AS group_id,
    nullif(split_part(topic, '/', 4), '') AS edge_node"""

IS_COMPLETE = """(timestamp IS NOT NULL AND timestamp_rx IS NOT NULL AND topic IS NOT NULL
    AND device_name IS NOT NULL AND device_type IS NOT NULL AND description IS NOT NULL
    AND measure IS NOT NULL AND unit IS NOT NULL AND NOT isnan(measure))"""

HAS_SHORT_TEXT = """coalesce(greatest(length(topic), length(device_name), length(device_type),
    length(description), length(unit)), 0) <= 255"""

# CTEs for the readings table and commonly used derived relations.
WITH_READINGS = f"""
WITH RECURSIVE every_reading AS (
    SELECT * REPLACE (
        timestamp AT TIME ZONE 'UTC' AS timestamp, timestamp_rx AT TIME ZONE 'UTC' AS timestamp_rx)
    FROM readings
), complete AS (
    SELECT * FROM every_reading WHERE {IS_COMPLETE}
), finite AS (
    SELECT * FROM complete WHERE isfinite(measure)
), on_machines AS (
    SELECT *, {NODE_COLUMNS} FROM finite WHERE group_id IS NOT NULL AND edge_node IS NOT NULL
), points AS (
    SELECT device_name, unit, timestamp_rx, measure FROM finite
    QUALIFY row_number() OVER (
        PARTITION BY device_name, unit, timestamp_rx ORDER BY timestamp DESC, measure DESC) = 1
), ranges AS (
    SELECT device_name, unit, list_min(bounds) AS low_bound, list_max(bounds) AS high_bound
    FROM devices WHERE len(bounds) = 2 AND isfinite(bounds[1]) AND isfinite(bounds[2])
)"""

SERIES_WINDOW = (
    "WINDOW series AS (PARTITION BY device_name, unit ORDER BY timestamp_rx)"
)

READING_COLUMNS = "timestamp, timestamp_rx, topic, device_name, device_type, description, measure, unit"


def build_rollup_sql(relation: str, grains: str = SIX_GRAINS, more: str = "") -> str:
    """Build SQL to roll up readings, appending the aggregates in ``more`` to the base columns."""
    return f"""
    SELECT date_trunc(batch, r.timestamp_rx) AS timestamp_rx, device_name, device_type,
        description, {STATISTICS}, unit, batch {more}
    FROM {relation} r, unnest({grains}) grains(batch)
    GROUP BY ALL"""


def parse_json_object(text_expr: str) -> str:
    """Build SQL to parse a strict JSON object (else null), converting single quotes to double."""
    double_quoted_token = r"""'"' || array_to_string(list_transform(
        regexp_extract_all(token[2:-2], '\\.|"|[^\\"]+'),
        lambda part: CASE part WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE part END), '') || '"'
    """
    strict_json = rf"""array_to_string(list_transform(
        regexp_extract_all({text_expr}, '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.'),
        lambda token: CASE WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN {double_quoted_token}
            ELSE regexp_replace(token, 'nan|inf', '?') END), '')"""
    return f"CASE WHEN ltrim({text_expr}) LIKE '{{%' THEN try_cast({strict_json} AS JSON) END"


def _epoch_ms_to_timestamp(epoch_ms: str) -> str:
    return f"""CASE WHEN regexp_full_match({epoch_ms}, '-?[0-9]+')
        AND try_cast({epoch_ms} AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(try_cast({epoch_ms} AS BIGINT)) END"""


# CTEs that decode the nested JSON in the envelopes table into readings.
WITH_DECODED = f"""
WITH opened AS (
    SELECT *, try_cast(value AS JSON) ->> '$.data[0]' AS topic,
        try_cast(value AS JSON) ->> '$.data[1]' AS payload_text
    FROM envelopes
), payloads AS (
    SELECT *, {parse_json_object("payload_text")} AS payload FROM opened
), metric_lists AS (
    SELECT *, CASE
        WHEN json_type(payload, '$.metrics') = 'OBJECT' THEN [payload -> '$.metrics']
        WHEN json_array_length(payload, '$.metrics') > 0 THEN payload -> '$.metrics[*]'
        ELSE [NULL] END AS listed
    FROM payloads
), metrics AS (
    SELECT *, unnest(listed) AS metric, generate_subscripts(listed, 1) AS metric_index
    FROM metric_lists
), contents AS (
    SELECT *, {parse_json_object("(metric ->> '$.value')")} AS content FROM metrics
), decoded AS (
    SELECT *,
        {_epoch_ms_to_timestamp("(metric ->> '$.timestamp')")} AS timestamp,
        {_epoch_ms_to_timestamp("(payload -> '$.timestamp_rx')::VARCHAR")} AS timestamp_rx,
        metric ->> '$.name' AS device_name,
        content ->> '$.device_type' AS device_type,
        content ->> '$.description' AS description,
        try_cast((content -> '$.measure')::VARCHAR AS FLOAT) AS measure,
        content ->> '$.unit' AS unit
    FROM contents
), complete AS (
    SELECT * FROM decoded WHERE {IS_COMPLETE}
)"""

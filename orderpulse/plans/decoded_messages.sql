-- Every message of order_envelopes with its position and the ten decoded event fields.
-- Invalid UTF-8 is repaired byte sequence by byte sequence (each maximal invalid
-- subpart becomes U+FFFD); only a JSON object yields fields; integers must be JSON
-- integers in range; prices are rounded half up to cents; times are ISO-8601 (UTC when
-- no offset is given) or integer epoch seconds.
WITH texts AS (
    SELECT
        topic, "partition", "offset", "timestamp", value,
        CASE
            WHEN key IS NULL THEN NULL
            WHEN try(decode(key)) IS NOT NULL THEN decode(key)
            ELSE decode(unhex(array_to_string(list_transform(
                regexp_extract_all(hex(key), '([0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9ACEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|E[1-9ACEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]([89AB][0-9A-F])?|F[123][89AB][0-9A-F]([89AB][0-9A-F])?|F48[0-9A-F]([89AB][0-9A-F])?|..)'),
                lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9ACEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), '')))
        END AS key_text,
        CASE
            WHEN value IS NULL THEN NULL
            WHEN try(decode(value)) IS NOT NULL THEN decode(value)
            ELSE decode(unhex(array_to_string(list_transform(
                regexp_extract_all(hex(value), '([0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9ACEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|E[1-9ACEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]([89AB][0-9A-F])?|F[123][89AB][0-9A-F]([89AB][0-9A-F])?|F48[0-9A-F]([89AB][0-9A-F])?|..)'),
                lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9ACEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), '')))
        END AS payload
    FROM order_envelopes
),
objects AS (
    SELECT *,
        CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
    FROM texts
)
SELECT
    topic AS kafka_topic,
    "partition" AS kafka_partition,
    "offset" AS kafka_offset,
    "timestamp" AS kafka_timestamp,
    nullif(key_text, '') AS message_key,
    CASE json_type(obj, '$.event_id') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(obj, '$.event_id')
        ELSE CAST(json_extract(obj, '$.event_id') AS VARCHAR) END AS event_id,
    CASE WHEN json_type(obj, '$.order_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(obj, '$.order_id') AS BIGINT) END AS order_id,
    CASE WHEN json_type(obj, '$.customer_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(obj, '$.customer_id') AS BIGINT) END AS customer_id,
    CASE WHEN json_type(obj, '$.product_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(obj, '$.product_id') AS BIGINT) END AS product_id,
    CASE WHEN json_type(obj, '$.quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(obj, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN json_type(obj, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
        THEN try_cast(json_extract_string(obj, '$.unit_price') AS DECIMAL(12, 2)) END AS unit_price,
    CASE WHEN json_type(obj, '$.line_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
        THEN try_cast(json_extract_string(obj, '$.line_total') AS DECIMAL(14, 2)) END AS line_total,
    CASE json_type(obj, '$.status') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(obj, '$.status')
        ELSE CAST(json_extract(obj, '$.status') AS VARCHAR) END AS status,
    CASE json_type(obj, '$.city') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(obj, '$.city')
        ELSE CAST(json_extract(obj, '$.city') AS VARCHAR) END AS city,
    CASE json_type(obj, '$.event_time')
        WHEN 'VARCHAR' THEN CASE
            WHEN regexp_matches(json_extract_string(obj, '$.event_time'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                THEN try_cast(json_extract_string(obj, '$.event_time') AS TIMESTAMPTZ)
            ELSE try_cast(json_extract_string(obj, '$.event_time') AS TIMESTAMP) AT TIME ZONE 'UTC'
        END
        WHEN 'BIGINT' THEN to_timestamp(try_cast(json_extract_string(obj, '$.event_time') AS BIGINT))
        WHEN 'UBIGINT' THEN to_timestamp(try_cast(json_extract_string(obj, '$.event_time') AS BIGINT))
    END AS event_time,
    payload,
    obj IS NOT NULL AS is_object,
    json_valid(payload) AS is_json,
    value IS NOT NULL AND octet_length(value) > 0 AND try(decode(value)) IS NOT NULL AS is_utf8,
    CASE WHEN obj IS NOT NULL THEN json_keys(obj) END AS payload_keys
FROM objects

WITH envelopes AS (
    SELECT DISTINCT message_id, CASE WHEN json_valid(body) THEN json(body) END AS envelope FROM push_messages
), texts AS (
    SELECT *, json_type(envelope, '$.message.data') AS data_type, envelope ->> '$.message.data' AS data,
           CASE data_type WHEN 'OBJECT' THEN data WHEN 'VARCHAR' THEN TRY(decode(from_base64(data))) END AS text
    FROM envelopes
)
SELECT message_id,
       CASE WHEN envelope IS NULL THEN 'unparseable'
            WHEN envelope::VARCHAR IN ('null', 'false', '""', '[]', '{}') OR TRY_CAST(envelope::VARCHAR AS DOUBLE) = 0
                THEN 'empty'
            WHEN NOT json_exists(envelope, '$.message') THEN 'format'
            WHEN data_type IS NULL OR data_type NOT IN ('OBJECT', 'VARCHAR') THEN 'no_data'
            WHEN payload IS NULL THEN 'payload' ELSE 'ok' END AS reason,
       CASE WHEN json_type(payload) = 'VARCHAR' THEN 'string'
            WHEN json_type(payload) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(payload)) END AS payload_kind,
       IF(json_type(payload, '$.msg') = 'VARCHAR', payload ->> '$.msg', NULL) AS msg
FROM (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS payload FROM texts)

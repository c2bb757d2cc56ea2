-- The last value of each top-level field of the JSON object that a payload starts with.
-- The pattern cuts that object out; it allows for objects nested three deep.
WITH objects AS (
    SELECT msg_offset, regexp_extract(
        try(decode(payload)),
        replace('(?s)^\s*\{(?:ITEM|\{(?:ITEM|\{(?:ITEM)*\})*\})*\}',
                'ITEM', '"(?:[^"\\]|\\.)*"|[^"{}]')) AS body
    FROM topic_messages
)
SELECT msg_offset, field.key AS name, field.value ->> '$' AS text,
    CASE field.type WHEN 'VARCHAR' THEN 'string'
        WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        ELSE lower(field.type) END AS json_type
FROM objects, json_each(CASE WHEN json_valid(body) THEN body ELSE '{}' END) AS field
QUALIFY row_number() OVER (PARTITION BY msg_offset, field.key ORDER BY field.id DESC) = 1

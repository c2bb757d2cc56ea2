WITH raw AS (
    SELECT broker_ts, broker_ts::DATE AS delivery, decoded.*
    FROM topic_messages JOIN ${decode_messages} AS decoded USING (msg_offset)
)
SELECT * FROM ${normalized_raw}

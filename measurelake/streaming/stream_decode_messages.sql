FROM ${decode_messages}

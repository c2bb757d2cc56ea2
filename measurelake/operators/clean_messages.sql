SELECT * EXCLUDE (valid) FROM ${normalized_messages} WHERE valid

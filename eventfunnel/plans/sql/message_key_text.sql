SELECT "topic", "partition", "offset", decode("key") AS key_text FROM log_messages

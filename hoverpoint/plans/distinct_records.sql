-- Every broker record once.
SELECT DISTINCT ON (topic, "partition", "offset") * FROM position_messages

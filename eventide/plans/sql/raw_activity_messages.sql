-- The activity topic's messages as stored.
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp" FROM log_records

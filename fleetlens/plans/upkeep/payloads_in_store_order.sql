-- What payload_store_compaction returns, but for segment: where a segment ends is left to the sort.
SELECT *, row_number() OVER (ORDER BY id NULLS LAST, human_name NULLS LAST, time_stamp NULLS LAST, seq) - 1 AS position
FROM (SELECT DISTINCT ON (seq) * FROM payloads)

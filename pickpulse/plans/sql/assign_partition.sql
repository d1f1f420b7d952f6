-- Bus partition from the integer routing key modulo 3; no key goes to 0.
SELECT request_id, partitioner_key,
       CASE WHEN partitioner_key IS NULL THEN 0
            WHEN regexp_full_match(partitioner_key, '-?[0-9]+')
                 AND TRY_CAST(partitioner_key AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(((TRY_CAST(partitioner_key AS BIGINT) % 3) + 3) % 3 AS INTEGER)
       END AS partition
FROM publish_requests

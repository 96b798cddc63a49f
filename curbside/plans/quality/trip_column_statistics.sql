-- Nulls, distinct values and range of every column of the trips.
WITH cells AS (
    SELECT column_name, type, text,
           CASE WHEN type = 'BIGINT' THEN text::BIGINT END AS whole,
           CASE WHEN type IN ('BIGINT', 'DOUBLE') THEN text::DOUBLE END AS number,
           CASE WHEN type = 'TIMESTAMP' THEN text::TIMESTAMP END AS moment,
           CASE WHEN type = 'VARCHAR' THEN text END AS words
    FROM (SELECT COLUMNS(*)::VARCHAR FROM taxi_trips)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN (SELECT column_name, column_type AS type FROM (DESCRIBE taxi_trips)) USING (column_name)
)
SELECT column_name, count(type) - count(text) AS null_count, count(text) AS value_count,
       count(DISTINCT (whole, number, moment, words)) FILTER (text IS NOT NULL) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time,
       min(words) AS min_text, max(words) AS max_text
FROM (SELECT column_name FROM (DESCRIBE taxi_trips)) LEFT JOIN cells USING (column_name)
GROUP BY column_name

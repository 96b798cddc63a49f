-- One row per archived record and header column, with the value in every type that it fits.
-- uses: archived_records
SELECT file_id, feed, line_no, is_long, place, text,
       lower(header[place]) AS name,
       place = list_position([lower(given) FOR given IN header], name) AS is_first_of_name,
       CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.0*)?')
            THEN try_cast(split_part(text, '.', 1) AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number,
       CASE WHEN text IN ('True', 'TRUE', 'true') THEN true
            WHEN text IN ('False', 'FALSE', 'false') THEN false END AS truth,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
             AND text NOT LIKE '0000%'
            THEN try_cast(text AS TIMESTAMP) END AS moment,
       CASE WHEN text IS NULL THEN NULL
            WHEN whole IS NOT NULL AND text NOT LIKE '%.%' THEN 'BIGINT'
            WHEN number IS NOT NULL THEN 'DOUBLE'
            WHEN truth IS NOT NULL THEN 'BOOLEAN'
            ELSE 'STRING' END AS form
FROM (SELECT file_id, feed, line_no, is_long, header,
             unnest(range(1, len(header) + 1)) AS place,
             unnest(texts[1:len(header)]) AS text
      FROM archived_records)

-- Every field of every trip record, in the type that all values of its file's column allow.
-- uses: archived_records
SELECT file_id, line_no, (place - 1)::INTEGER AS place, header[place] AS column_name, inferred_type,
       (CASE WHEN inferred_type = 'BIGINT' THEN text END)::BIGINT AS as_bigint,
       (CASE WHEN inferred_type = 'DOUBLE' THEN text END)::DOUBLE AS as_double,
       (CASE WHEN inferred_type = 'BOOLEAN' THEN text END)::BOOLEAN AS as_boolean,
       CASE WHEN inferred_type = 'STRING' THEN text END AS as_string
FROM (SELECT *,
             CASE WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')
                                AND try_cast(text AS BIGINT) NOT NULL)
                           FILTER (text NOT NULL) OVER own THEN 'BIGINT'
                  WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                AND isfinite(try_cast(text AS DOUBLE))) OVER own THEN 'DOUBLE'
                  WHEN bool_and(text IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) OVER own
                      THEN 'BOOLEAN'
                  ELSE 'STRING' END AS inferred_type
      FROM (SELECT file_id, line_no, header, unnest(texts) AS text,
                   unnest(range(1, greatest(len(header), len(texts)) + 1)) AS place
            FROM archived_records
            WHERE feed = 'trips')
      WINDOW own AS (PARTITION BY file_id, place))

-- The fields that are a missing marker, or would be but for case or outer spaces.
-- uses: archived_records
SELECT feed, lower(name) AS column_name, token, text IS NULL AS becomes_null,
       count(*) AS occurrences, count(DISTINCT file_id) AS file_count
FROM (SELECT file_id, feed, unnest(header) AS name, unnest(fields) AS token, unnest(texts) AS text
      FROM archived_records
      WHERE NOT is_long)
WHERE translate(trim(token, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      IN ('', '#n/a', '#n/a n/a', '#na', '-1.#ind', '-1.#qnan', '-nan', '1.#ind', '1.#qnan',
          '<na>', 'n/a', 'na', 'null', 'nan', 'none')
GROUP BY ALL

-- The records of the statement files that a full refresh accepts, numbered.
-- uses: archived_values, accepted_statement_files
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS level_0,
       max(whole) FILTER (name = 'index') AS index,
       max(text) FILTER (name = 'posted_on') AS posted_on,
       max(whole) FILTER (name = 'account') AS account,
       max(text) FILTER (name = 'details') AS details,
       max(number) FILTER (name = 'amount') AS amount,
       max(number) FILTER (name = 'balance after') AS balance_after,
       max(truth) FILTER (name = 'cleared') AS cleared,
       max(text) FILTER (name = 'ref.no') AS ref_no,
       max(text) FILTER (name = 'disputed') AS disputed,
       max(text) FILTER (name = 'memo') AS memo
FROM archived_values JOIN accepted_statement_files USING (file_id)
GROUP BY file_id, line_no

-- All trip records with their position and chunk.
-- uses: numbered_trip_records
SELECT index, index // 100000 AS chunk_id, file_id, field_values, is_long FROM numbered_trip_records

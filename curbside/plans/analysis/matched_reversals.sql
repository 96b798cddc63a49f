-- Every reversal with the charge of the same rank in its group.
WITH entries AS (
    SELECT trip_id, round(total_amount * 100)::BIGINT AS cents,
           struct_pack(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                       dolocationid) AS trip,
           row_number() OVER (PARTITION BY trip, cents ORDER BY trip_id) AS turn
    FROM taxi_trips
)
SELECT reversal.trip_id AS reversal_trip_id, charge.trip_id AS charge_trip_id,
       -reversal.cents AS reversed_cents
FROM entries AS reversal
LEFT JOIN entries AS charge
       ON charge.trip IS NOT DISTINCT FROM reversal.trip
      AND charge.cents = -reversal.cents AND charge.turn = reversal.turn
WHERE reversal.cents < 0

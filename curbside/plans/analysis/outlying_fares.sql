-- The fares more than three interquartile ranges outside their route's quartiles.
WITH fares AS (
    SELECT trip_id, pulocationid, dolocationid, round(fare_amount * 100)::BIGINT AS fare_cents
    FROM taxi_trips
    WHERE fare_cents > 0
), quartiles AS (
    SELECT pulocationid, dolocationid,
           list_sort(list(fare_cents))[ceil(count(*) / 4)::BIGINT] AS q1_cents,
           list_sort(list(fare_cents))[ceil(3 * count(*) / 4)::BIGINT] AS q3_cents
    FROM fares
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT fares.*, q1_cents, q3_cents,
       CASE WHEN fare_cents > q3_cents + 3 * (q3_cents - q1_cents) THEN 'high'
            WHEN fare_cents < q1_cents - 3 * (q3_cents - q1_cents) THEN 'low' END AS side
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE side IS NOT NULL

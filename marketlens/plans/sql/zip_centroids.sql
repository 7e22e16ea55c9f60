-- One point, city and state per zip prefix.
SELECT geolocation_zip_code_prefix,
       avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng,
       min(geolocation_city) AS geolocation_city,
       min(geolocation_state) AS geolocation_state,
       count(*) AS sightings
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY ALL

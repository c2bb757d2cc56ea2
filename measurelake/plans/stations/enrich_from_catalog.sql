WITH joined AS (
    SELECT own, listing, listing.station_id NOTNULL AS listed,
        coalesce(trim(own.country, ' '), '') = ''
            AND coalesce(trim(listing.country, ' '), '') <> '' AS takes_country,
        coalesce(trim(own.city, ' '), '') = ''
            AND coalesce(trim(listing.city, ' '), '') <> '' AS takes_city,
        (abs(own.lat) <= 90 AND abs(own.lon) <= 180) IS NOT TRUE
            AND (abs(listing.lat) <= 90 AND abs(listing.lon) <= 180) IS TRUE AS takes_position
    FROM curated_readings AS own
    LEFT JOIN station_catalog AS listing ON listing.station_id = own.station_id
)
SELECT own.id, own.station_id, own.pollutant, own.observed_at, own.value,
    if(takes_country, listing.country, own.country) AS country,
    if(takes_city, listing.city, own.city) AS city,
    if(takes_position, listing.lat, own.lat) AS lat, if(takes_position, listing.lon, own.lon) AS lon,
    listed, takes_country::INT + takes_city::INT + takes_position::INT AS filled_fields
FROM joined

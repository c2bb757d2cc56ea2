SELECT station_id, neighbour_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id))::INT AS rank_no,
    distance_m
FROM ${station_distances}
WHERE station_id <> neighbour_id AND distance_m <= 10000
QUALIFY rank_no <= 5

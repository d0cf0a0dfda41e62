WITH known AS $labelled,
     cells AS MATERIALIZED $feature_values(known),
     ranges AS (
         SELECT feature, level, count(*) AS size, if(min(value) = max(value), 0.5, 0) AS margin,
                min(value) - margin AS range_low, max(value) + margin AS range_high
         FROM cells GROUP BY feature, level
     ),
     counts AS (
         SELECT feature, level, least(floor(25 * (value - range_low) / (range_high - range_low) + 1e-9), 24) AS place,
                count(*) AS found
         FROM cells JOIN ranges USING (feature, level) GROUP BY ALL
     )
SELECT feature, level, place::INT AS bin, range_low, range_high, coalesce(found, 0) AS n,
       n / size / ((range_high - range_low) / 25) AS density
FROM (SELECT *, unnest(range(25)) AS place FROM ranges) LEFT JOIN counts USING (feature, level, place)

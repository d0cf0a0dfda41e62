WITH reported AS (FROM $requests JOIN $final_outcomes USING (request_id) WHERE $in_range),
     cells AS (SELECT level AS actual, unnest(['Low', 'Medium', 'High', 'UNCERTAIN']) AS served_class FROM $levels)
SELECT actual, served_class, count(request_id) AS n
FROM cells LEFT JOIN $scored(reported) USING (actual, served_class)
GROUP BY ALL

WITH dated AS (SELECT *, date_trunc('week', request_time)::DATE AS part, $in_range AS valid FROM $requests),
     answered AS MATERIALIZED (SELECT part, valid, served_class, top_level AS predicted, actual
                               FROM $scored(dated) LEFT JOIN $final_outcomes USING (request_id)),
     cases AS (FROM answered WHERE valid AND actual IS NOT NULL)
SELECT part AS week_start, count(*) AS requests, count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (valid AND served_class = 'UNCERTAIN') AS uncertain, coalesce(n, 0) AS monitored, accuracy,
       f1_weighted, avg((served_class = actual)::INT) FILTER (valid AND served_class != 'UNCERTAIN') AS decided_accuracy
FROM answered LEFT JOIN $quality(cases) USING (part)
GROUP BY part, n, accuracy, f1_weighted

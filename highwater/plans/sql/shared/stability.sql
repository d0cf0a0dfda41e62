-- The stability index per `part` and factor of live profiles, against all surveys.
(WITH past AS $factor_values(surveys),
      edges AS (SELECT factor, quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS edge
                FROM past GROUP BY factor),
      buckets AS (SELECT factor, unnest(range(1, 11)) AS bucket, unnest(edge[1:10]) AS low, unnest(edge[2:11]) AS high
                  FROM edges),
      expected AS (SELECT factor, bucket,
                          avg((value >= low AND (value < high OR bucket = 10 AND value = high))::INT) AS e
                   FROM past JOIN buckets USING (factor) GROUP BY ALL),
      actual AS (SELECT part, factor, bucket, count(*) AS n_live,
                        avg((value >= low AND (value < high OR bucket = 10 AND value = high))::INT) AS a
                 FROM $factor_values($input) JOIN buckets USING (factor) GROUP BY ALL)
 SELECT part, factor, n_live, sum((a - e) * ln((a + 1e-6) / (e + 1e-6))) AS psi, 1 - sum(a) AS outside_share
 FROM actual JOIN expected USING (factor, bucket)
 GROUP BY ALL)

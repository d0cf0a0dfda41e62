-- Accuracy and support-weighted F1 per `part` of rows that have `actual` and `predicted` levels.
(SELECT part, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
        sum(support * 2 * hits / nullif(support + guesses, 0) ORDER BY level) / sum(support) AS f1_weighted
 FROM (SELECT part, level, count(*) FILTER (actual = level) AS support, count(*) FILTER (predicted = level) AS guesses,
              count(*) FILTER (actual = level AND predicted = level) AS hits
       FROM $input, $levels
       GROUP BY part, level)
 GROUP BY part)

SELECT model_version, truth.level AS actual, guess.level AS predicted,
       count(*) FILTER (survey.level = truth.level AND top_level = guess.level) AS n
FROM $scored_surveys AS survey, $levels AS truth, $levels AS guess
GROUP BY ALL

-- Probabilities and classes for rows that have a list of `features` and a model's terms.
(WITH scores AS (
     SELECT * EXCLUDE (features, terms), [
         bias_low + list_sum([terms[i].weight_low * (x - terms[i].centre) / terms[i].spread FOR x, i IN features]),
         bias_medium
             + list_sum([terms[i].weight_medium * (x - terms[i].centre) / terms[i].spread FOR x, i IN features]),
         bias_high + list_sum([terms[i].weight_high * (x - terms[i].centre) / terms[i].spread FOR x, i IN features])
     ] AS z
     FROM $input
 ),
 odds AS (SELECT *, [exp(x - list_max(z)) FOR x IN z] AS e FROM scores),
 shares AS (SELECT *, [x / list_sum(e) FOR x IN e] AS p FROM odds)
 SELECT *, p[1] AS p_low, p[2] AS p_medium, p[3] AS p_high,
        CASE list_max(p) WHEN p[3] THEN 'High' WHEN p[1] THEN 'Low' ELSE 'Medium' END AS top_level,
        CASE WHEN list_max(p) < 0.65 THEN 'UNCERTAIN' ELSE top_level END AS served_class,
        round(100 * list_max(p), 2) AS confidence,
        round(100 * round(p[3], 4) + 50 * round(p[2], 4) + 10 * round(p[1], 4), 3) AS risk_score
 FROM shares)

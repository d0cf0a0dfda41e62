WITH known AS $labelled,
     seen AS MATERIALIZED (SELECT level, $factors FROM $capped(known) WHERE is_current),
     held AS (
         SELECT feature AS ablated, place, median(value) AS middle
         FROM $feature_values(seen) JOIN $feature_names USING (feature) GROUP BY ALL
         UNION ALL
         SELECT 'baseline', 0, NULL
     ),
     altered AS (
         SELECT * EXCLUDE (profile), $unpacked
         FROM (SELECT level, held.*, [if(i = place, middle, x) FOR x, i IN [$factors]] AS profile FROM seen, held)
     ),
     listed AS (SELECT level, ablated, model.*, [if(i = place, middle, x) FOR x, i IN [$factors, $derived]] AS features
                FROM $with_features(altered), (FROM $models WHERE is_current) AS model),
     cases AS (SELECT ablated AS part, level AS actual, top_level AS predicted FROM $softmax(listed)),
     drops AS (
         SELECT part AS ablated, accuracy, f1_weighted,
                max(accuracy) FILTER (part = 'baseline') OVER () - accuracy AS accuracy_drop,
                max(f1_weighted) FILTER (part = 'baseline') OVER () - f1_weighted AS f1_drop
         FROM $quality(cases)
     )
SELECT *, row_number() OVER (ORDER BY f1_drop DESC, ablated)::INT AS rank FROM drops

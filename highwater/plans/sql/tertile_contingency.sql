WITH known AS $labelled,
     cells AS MATERIALIZED $factor_values(known),
     sorted AS (SELECT factor, list(value ORDER BY value) AS v, count(*) - 1 AS last FROM cells GROUP BY factor),
     edges AS (
         SELECT factor, list_sort(list_distinct([
             v[1 + k * last // 3] + (v[1 + (k * last + 2) // 3] - v[1 + k * last // 3]) * (k * last % 3) / 3
             FOR k IN range(4)
         ])) AS edge
         FROM sorted
     ),
     binned AS (SELECT *, len([e FOR e IN edge[2:] IF e < value])::INT AS bin
                FROM cells JOIN edges USING (factor) WHERE len(edge) > 1)
SELECT factor, bin, edge[bin + 1] AS edge_low, edge[bin + 2] AS edge_high, count(*) FILTER (level = 'Low') AS n_low,
       count(*) FILTER (level = 'Medium') AS n_medium, count(*) FILTER (level = 'High') AS n_high
FROM binned
GROUP BY ALL

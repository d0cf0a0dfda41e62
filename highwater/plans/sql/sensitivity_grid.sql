WITH cases AS (
    SELECT row_number() OVER (ORDER BY f * v * m DESC, f, v)::INT AS rank, f::DOUBLE AS flood_frequency,
           v::DOUBLE AS vulnerability, m::DOUBLE AS mitigation
    FROM unnest([0.1, 0.3, 0.5, 1.0]) AS a(f), unnest([0.10, 0.15, 0.25]) AS b(v), unnest([0.30, 0.40, 0.50]) AS c(m)
)
SELECT district_id, cases.*, assets * vulnerability * flood_frequency * (1 + p_high) * mitigation AS annual_savings,
       annual_savings * annuity AS npv
FROM $economic_inputs, cases
WHERE rank <= 20

(WITH valid AS (FROM districts WHERE $in_range)
 SELECT district_id, if(isfinite(high_override), high_override, round(p_high, 4)) AS p_high,
        coalesce(population, 50000) * if(isfinite(property_value), property_value, 75000) AS assets,
        if(isfinite(flood_frequency), flood_frequency, 0.3) AS frequency,
        if(isfinite(vulnerability), vulnerability, 0.15) AS share_lost,
        if(isfinite(mitigation), mitigation, 0.4) AS share_saved,
        if(isfinite(system_cost), system_cost, 500000) AS cost, coalesce(horizon_years, 10) AS years,
        coalesce(list_sum([pow(1 + if(isfinite(discount_rate), discount_rate, 0.05), -t)
                           FOR t IN range(1, coalesce(horizon_years, 10) + 1)]), 0) AS annuity
 FROM $scored(valid))

WITH lives AS (
    SELECT network, material_label AS material, bool_or(quick_rating[1] >= '4') AS has_failed,
        year(coalesce(min(inspection_date) FILTER (quick_rating[1] >= '4'), max(inspection_date)))
            - install_year AS age
    FROM $all_pipes JOIN $all_inspections USING (network, line_id)
    WHERE install_year > 0 AND regexp_matches(quick_rating, '^[0-5]')
        AND inspection_date <= TIMESTAMP '2024-01-15' AND year(inspection_date) >= install_year
    GROUP BY network, line_id, material_label, install_year
), ages AS (
    SELECT network, material, ages.age, count(*) AS at_risk,
        count(*) FILTER (lives.age = ages.age AND has_failed) AS failed,
        count(*) FILTER (lives.age = ages.age AND NOT has_failed) AS censored
    FROM (SELECT DISTINCT network, material, age FROM lives) ages
    JOIN lives USING (network, material)
    WHERE lives.age >= ages.age
    GROUP BY ALL
)
SELECT network, material, age::INTEGER AS age_years, at_risk, failed, censored,
    product(1 - failed / at_risk) OVER (PARTITION BY network, material ORDER BY age) AS survival
FROM ages

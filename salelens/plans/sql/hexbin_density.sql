-- Sales per hexagonal cell of each numeric feature against each target.
-- uses: numeric_values
WITH scaled AS (
    SELECT *, (value - origin) / step AS steps
    FROM numeric_values
    JOIN (
        SELECT name, IF(is_feature, 1e-9 * (max(value) - min(value)), 0) AS margin, min(value) - margin AS origin,
            (max(value) + margin - origin) / IF(is_feature, 40, 23) AS step
        FROM numeric_values
        GROUP BY name, is_feature
        HAVING min(value) < max(value)
    ) USING (name)
), cells AS (
    SELECT y.name AS target, x.name AS feature, x.steps AS u, y.steps AS v,
        (u - round_even(u, 0)) ** 2 + 3 * (v - round_even(v, 0)) ** 2
            < (u - (floor(u) + 0.5)) ** 2 + 3 * (v - (floor(v) + 0.5)) ** 2 AS on_whole_steps,
        IF(on_whole_steps, 2 * round_even(u, 0), 2 * floor(u) + 1)::INT AS u2,
        IF(on_whole_steps, 2 * round_even(v, 0), 2 * floor(v) + 1)::INT AS v2,
        x.origin + x.step * u2 / 2 AS x_center, y.origin + y.step * v2 / 2 AS y_center
    FROM scaled AS x JOIN scaled AS y USING (market_hash_name, paint_index, id)
    WHERE x.is_feature AND y.name LIKE 'target%'
)
SELECT target, feature, u2, v2, x_center, y_center, count(*) AS n FROM cells GROUP BY ALL

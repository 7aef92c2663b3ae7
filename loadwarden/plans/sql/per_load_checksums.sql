SELECT load_dt, count(DISTINCT load_source) AS sources, count(*) AS count,
       CAST(sum(quality) AS BIGINT) AS sum_quality, fsum(alcohol) AS sum_alcohol, fsum(density) AS sum_density,
       fsum(pH) AS sum_pH, fsum(volatile_acidity) AS sum_volatile_acidity, CAST(sum(id) AS DECIMAL(38, 0)) AS sum_id
FROM bronze_rows GROUP BY load_dt

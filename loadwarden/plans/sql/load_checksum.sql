SELECT fsum(fixed_acidity) AS sum_fixed_acidity, fsum(volatile_acidity) AS sum_volatile_acidity,
       fsum(citric_acid) AS sum_citric_acid, fsum(residual_sugar) AS sum_residual_sugar,
       fsum(chlorides) AS sum_chlorides, fsum(free_sulfur_dioxide) AS sum_free_sulfur_dioxide,
       fsum(total_sulfur_dioxide) AS sum_total_sulfur_dioxide, fsum(density) AS sum_density,
       fsum(pH) AS sum_pH, fsum(sulphates) AS sum_sulphates, fsum(alcohol) AS sum_alcohol,
       CAST(sum(quality) AS BIGINT) AS sum_quality, CAST(sum(id) AS DECIMAL(38, 0)) AS sum_id,
       count(*) AS count
FROM bronze_rows

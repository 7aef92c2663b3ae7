SELECT fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide,
       total_sulfur_dioxide, density, pH, sulphates, alcohol, quality,
       count(*) AS occurrences, count(DISTINCT load_dt) AS loads,
       count(DISTINCT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/'))) AS sources
FROM bronze_rows
GROUP BY ALL
HAVING count(*) >= 2

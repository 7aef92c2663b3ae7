SELECT load_dt, load_source, id,
       CAST(row_number() OVER (PARTITION BY load_dt ORDER BY id NULLS FIRST, load_source NULLS FIRST,
            fixed_acidity NULLS FIRST, volatile_acidity NULLS FIRST, citric_acid NULLS FIRST, residual_sugar NULLS FIRST,
            chlorides NULLS FIRST, free_sulfur_dioxide NULLS FIRST, total_sulfur_dioxide NULLS FIRST, density NULLS FIRST,
            pH NULLS FIRST, sulphates NULLS FIRST, alcohol NULLS FIRST, quality NULLS FIRST) AS INTEGER) AS row_id
FROM bronze_rows

WITH records AS (SELECT *, cnt AS record FROM {{clean_rentals}} WHERE split = 'train'),
encoded AS {{encoded}}, features AS (
  SELECT 'num__' || column_name AS feature, value AS x, record AS y FROM encoded WHERE code_no IS NULL
  UNION ALL
  SELECT 'cat__' || column_name || '_' || seen, (value = seen)::DOUBLE, record FROM encoded
  JOIN (SELECT DISTINCT column_name, value::INT AS seen FROM encoded WHERE code_no > 0) USING (column_name)
), scores AS (
  SELECT feature, if(count(*) < 3 OR stddev_pop(x) < 1e-9 OR stddev_pop(y) = 0, 0,
    (count(*) - 2) * pow(corr(x, y), 2) / (1 - pow(corr(x, y), 2))) AS f_score
  FROM features GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY printf('%.7e', f_score)::DOUBLE DESC, feature)::INT AS score_rank,
  score_rank <= 14 AS selected
FROM scores

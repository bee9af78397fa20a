SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY avg(cnt) DESC, hr)::INT AS hour_rank,
  hr, count(*) AS n, avg(cnt) AS mean_cnt
FROM {{clean_rentals}} GROUP BY city_id, hr QUALIFY hour_rank <= 5

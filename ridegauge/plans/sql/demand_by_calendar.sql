SELECT field, code, label, count(*) AS n, floor(sum(cnt) * 100 / count(*) + 0.5) / 100 AS mean_cnt
FROM (UNPIVOT {{clean_rentals}} ON hr, weekday, mnth, season, yr INTO NAME field VALUE code)
LEFT JOIN code_labels USING (field, code) GROUP BY ALL

SELECT *,
  (try_cast(dteday AS DATE) - DATE '1970-01-01') * 24 + hr AS hour_no,
  ('0x' || left(md5('42:' || instant), 15))::BIGINT / pow(2, 60) AS u,
  CASE WHEN yr = 1 THEN 'production' WHEN u < 0.1 THEN 'reference' WHEN u < 0.28 THEN 'test' ELSE 'train' END
    AS split
FROM (SELECT DISTINCT * FROM {{valid_rentals}})
QUALIFY count(*) OVER (PARTITION BY instant) = 1

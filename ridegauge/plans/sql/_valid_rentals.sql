SELECT * FROM hourly_rentals
WHERE season BETWEEN 1 AND 4 AND yr BETWEEN 0 AND 1 AND mnth BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23
  AND holiday BETWEEN 0 AND 1 AND weekday BETWEEN 0 AND 6 AND workingday BETWEEN 0 AND 1
  AND weathersit BETWEEN 1 AND 4
  AND temp BETWEEN 0 AND 1 AND atemp BETWEEN 0 AND 1 AND hum BETWEEN 0 AND 1 AND windspeed BETWEEN 0 AND 1
  AND isfinite(temp + atemp + hum + windspeed) AND casual >= 0 AND registered >= 0 AND cnt >= 1
  AND length(dteday) = 10 AND try_cast(dteday AS DATE)::VARCHAR = dteday

SELECT *, date_trunc('minute', logged_at) - to_minutes(unnest(range(5))) AS window_start FROM {{served_records}}

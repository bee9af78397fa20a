SELECT * FROM {{cleaned_runs}}

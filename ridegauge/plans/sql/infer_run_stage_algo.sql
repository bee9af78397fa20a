SELECT run_id, stage, algo FROM {{classified_runs}}

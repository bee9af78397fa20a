SELECT DISTINCT *, prediction - target AS miss FROM scored_hours WHERE isfinite(prediction) AND target IS NOT NULL

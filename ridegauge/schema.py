"""Column names, column groups and valid ranges for hourly observations."""

# Inclusive bounds; None means unbounded.
RANGES = {
    "season": (1, 4),
    "yr": (0, 1),
    "mnth": (1, 12),
    "hr": (0, 23),
    "holiday": (0, 1),
    "weekday": (0, 6),
    "workingday": (0, 1),
    "weathersit": (1, 4),
    "temp": (0, 1),
    "atemp": (0, 1),
    "hum": (0, 1),
    "windspeed": (0, 1),
    "casual": (0, None),
    "registered": (0, None),
    "cnt": (1, None),
}

CODE_COLUMNS = (
    "season",
    "yr",
    "mnth",
    "hr",
    "holiday",
    "weekday",
    "workingday",
    "weathersit",
)
WEATHER_COLUMNS = ("temp", "atemp", "hum", "windspeed")
COUNT_COLUMNS = ("casual", "registered", "cnt")
TARGET = "cnt"

NUMERIC = (*WEATHER_COLUMNS, "hr", "mnth")
CATEGORICAL = ("season", "holiday", "workingday", "weathersit", "weekday")
FEATURES = tuple(name for name in (*CODE_COLUMNS, *WEATHER_COLUMNS) if name != "yr")
# The continuous (non-categorical) columns of a served record.
CONTINUOUS = (*WEATHER_COLUMNS, "prediction")

# Source columns and the type that each value must cast to.
SOURCE_TYPES = {
    "instant": "bigint",
    "dteday": "date",
    **dict.fromkeys(CODE_COLUMNS, "int"),
    **dict.fromkeys(WEATHER_COLUMNS, "double"),
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
RENTAL_COLUMNS = ("instant", "city_id", "station_id", *SOURCE_COLUMNS[1:])

# Run artifacts for a release. The model and preprocessor files contain JSON.
METRICS_FILE = "metrics.json"
MODEL_FILE = "model.bin"
PREPROCESSOR_FILE = "preprocessor.bin"
# Run param holding the saved model's path; registration copies it to the model version.
MODEL_DIR_PARAM = "model_dir"

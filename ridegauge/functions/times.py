"""Date and UTC timestamp expressions. All results are independent of the session time zone."""


def is_date(text: str) -> str:
    """Check whether the string is a valid date in strict yyyy-MM-dd format; false for null.

    A cast alone also accepts unpadded fields and trailing text. Checking the length, the dashes and the last
    digit rejects those at a fraction of the cost of a regex.
    """
    has_date_format = (
        f"octet_length({text}) = 10 AND substr({text}, 5, 1) = '-' AND substr({text}, 8, 1) = '-' "
        f"AND contains('0123456789', substr({text}, 10, 1))"
    )
    return f"(({has_date_format} AND try_cast({text} AS date) >= DATE'0001-01-01') IS TRUE)"


def epoch_hour(date: str, hour: str) -> str:
    """Convert a date and hour of day to hours since the Unix epoch."""
    return f"(unix_date({date}) * 24 + {hour})"


def hour_timestamp(epoch_hours: str) -> str:
    """Convert hours since the Unix epoch to a timestamp."""
    return f"timestamp_seconds(bigint({epoch_hours}) * 3600)"


def window_start(timestamp: str, window_seconds: int) -> str:
    """Return the start of the timestamp's tumbling window, aligned to the Unix epoch (UTC midnight)."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {window_seconds * 1_000_000}L))"


def iso_seconds(millis: str) -> str:
    """Format epoch milliseconds as ISO 8601, such as 2024-03-09T07:05:00Z."""
    timestamp = f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + INTERVAL 1 SECOND * floor({millis} / 1000)"
    return f"concat(replace(string({timestamp}), ' ', 'T'), 'Z')"


def format_compact_hour(millis: str) -> str:
    """Format epoch milliseconds as yyMMddHH."""
    return f"translate(substr({iso_seconds(millis)}, 3, 11), '-T', '')"


def calendar_codes(date: str, holiday: str, first_year: int) -> dict[str, str]:
    """Derive calendar features from a date; weekday 0 is Sunday."""
    return {
        "yr": f"year({date}) - {first_year}",
        "mnth": f"month({date})",
        "weekday": f"dayofweek({date}) - 1",
        "workingday": f"int(weekday({date}) < 5 AND {holiday} = 0)",
    }

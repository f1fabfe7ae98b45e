"""Column expressions: time parsing and arithmetic, status codes, report formats."""

from floorwatch.functions.format import (
    decimal_minutes,
    minutes_label,
    rounded_minutes,
    timestamp_text,
)
from floorwatch.functions.lines import id_length, line_id_present, line_id_storable
from floorwatch.functions.status import status_encode
from floorwatch.functions.time import (
    epoch_seconds,
    parse_lenient,
    parse_strict,
    seconds_between,
)

__all__ = [
    "decimal_minutes",
    "epoch_seconds",
    "id_length",
    "line_id_present",
    "line_id_storable",
    "minutes_label",
    "parse_lenient",
    "parse_strict",
    "rounded_minutes",
    "seconds_between",
    "status_encode",
    "timestamp_text",
]

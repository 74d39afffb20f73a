"""Column expressions used inside the jobs: text fields, numbers, times and names."""

from quorate.functions.text import (
    decimal_or_null,
    is_json_object,
    pipe_fields,
    third_colon_part,
)
from quorate.functions.time import (
    iso_instant_ms,
    ms_to_utc_ntz,
    utc_date,
    utc_iso_text,
    local_wall_time,
)
from quorate.functions.names import context_title, try_suffix_rename, six_decimals

__all__ = [
    "decimal_or_null",
    "is_json_object",
    "pipe_fields",
    "third_colon_part",
    "iso_instant_ms",
    "ms_to_utc_ntz",
    "utc_date",
    "utc_iso_text",
    "local_wall_time",
    "context_title",
    "try_suffix_rename",
    "six_decimals",
]

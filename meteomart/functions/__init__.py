"""Column expressions: epoch and local-time arithmetic, publish windows,
surrogate keys and exact decimal means. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from meteomart.functions.aggs import decimal_mean
from meteomart.functions.keys import surrogate_key
from meteomart.functions.timefn import (
    day_start,
    epoch,
    epoch_to_local,
    epoch_to_utc,
    in_previous_local_day,
    in_wave,
    local_date,
    local_today,
    ntz_literal,
    ntz_to_epoch,
    offset_hours,
    since_previous_local_day,
    to_utc_wallclock,
)

__all__ = [
    "day_start",
    "epoch",
    "decimal_mean",
    "epoch_to_local",
    "epoch_to_utc",
    "in_previous_local_day",
    "in_wave",
    "local_date",
    "local_today",
    "ntz_literal",
    "ntz_to_epoch",
    "offset_hours",
    "since_previous_local_day",
    "surrogate_key",
    "to_utc_wallclock",
]

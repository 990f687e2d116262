"""Column expressions shared by the reports (all built-in Spark functions)."""

from fleetgauge.functions.text import (cut, decimal_text, description_first_label, long_label,
                                       matches_text, norm_text, person_name, short_label, spaced)
from fleetgauge.functions.dates import (day, epoch_micros, micros_between, month_start, ntz, start_of, week_start,
                                        whole_units_between)

__all__ = ["cut", "decimal_text", "description_first_label", "long_label", "matches_text",
           "norm_text", "person_name", "short_label", "spaced", "month_start", "week_start",
           "whole_units_between", "epoch_micros", "micros_between", "ntz", "day", "start_of"]

"""Column expressions shared by the jobs: parsing, calendar parts, classes, labels."""

from parkcast.functions.scalar import (
    STAMP_PATTERN, WEEKDAY_NAMES, day_of_month, event_time, from_wall_micros, micros_between, millis_between,
    minutes_between, seconds_between, wall_clock, wall_micros, free_ratio, format_stamp, half_hour, hour_label,
    occupancy_class, occupancy_decile, parse_int, parse_stamp, request_id, round_prediction,
    type_tag, weekday, weekday_name,
)

"""Column expressions shared by the operators; all are Spark built-ins."""

from orderflow.functions.files import file_date_from_name
from orderflow.functions.numbers import clean_number, parse_daily_date
from orderflow.functions.proxy import buy_fraction, split_buy, split_sell
from orderflow.functions.sessions import (
    in_regular_hours,
    local_date,
    regular_hours_on_clock,
    seconds_of_day,
    wall_clock,
)
from orderflow.functions.sides import encode_side_text, event_side
from orderflow.functions.time import bucket_start, utc_date

__all__ = [
    "file_date_from_name",
    "clean_number",
    "parse_daily_date",
    "buy_fraction",
    "split_buy",
    "split_sell",
    "local_date",
    "in_regular_hours",
    "regular_hours_on_clock",
    "seconds_of_day",
    "wall_clock",
    "encode_side_text",
    "event_side",
    "bucket_start",
    "utc_date",
]

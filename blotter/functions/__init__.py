"""Column expressions shared by the checks, the cleaning job and the reports."""

from blotter.functions.text import (
    blank, is_int, is_number, number, parse_date, is_date_text, is_time, repair_midnight,
    hour_of, as_text,
)

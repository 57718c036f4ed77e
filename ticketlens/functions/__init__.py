"""Column expressions shared by the operators: text cleanup, lenient parsing, rounding."""

from ticketlens.functions.parsing import parse_number, parse_timestamp, blank_to_null
from ticketlens.functions.rounding import round_binary, mean_half_away
from ticketlens.functions.text import collapse_whitespace, strip_whitespace, WHITESPACE_CLASS

__all__ = [
    "WHITESPACE_CLASS",
    "blank_to_null",
    "collapse_whitespace",
    "mean_half_away",
    "parse_number",
    "parse_timestamp",
    "round_binary",
    "strip_whitespace",
]

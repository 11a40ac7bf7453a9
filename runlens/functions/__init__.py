"""Column expressions shared by the operators."""

from runlens.functions.time import (
    midnight, seconds_between, week_start, whole_seconds_between)
from runlens.functions.text import (
    TAG_PATTERN, TICKET_PATTERN, extract_tag, ticket_refs)

__all__ = [
    "midnight", "seconds_between", "week_start", "whole_seconds_between",
    "TAG_PATTERN", "TICKET_PATTERN", "extract_tag", "ticket_refs",
]

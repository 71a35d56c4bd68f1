"""Column-to-column functions used throughout the cleaning and feature jobs."""

from passcast.functions.cleaning import (
    PLACEHOLDER,
    digamma_int,
    late_flag,
    lenient_int,
    normalize_band,
    pass_label,
    round_half_even,
    round_half_up,
    sentinel_to_null,
    strict_double,
    surrogate_key,
    zero_if_null,
)

"""Column expressions shared by the jobs; all are built-in Spark functions."""

from flightlake.functions.codes import fixed_width_key, pad_fixed, truncate_code
from flightlake.functions.timestamps import fallback_instant, parse_iso_instant, with_instants

__all__ = ["truncate_code", "pad_fixed", "fixed_width_key", "parse_iso_instant", "with_instants",
           "fallback_instant"]

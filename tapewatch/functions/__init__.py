"""Column builders shared by batch and streaming plans."""

from tapewatch.functions.globs import glob_to_regex
from tapewatch.functions.tags import (
    field_text, message_type, side_name, side_sign, tag_regex, tag_value,
)
from tapewatch.functions.times import (
    epoch_micros, format_log_time, from_epoch_micros, parse_log_time,
)

__all__ = [
    "epoch_micros", "field_text", "format_log_time",
    "from_epoch_micros", "glob_to_regex", "message_type", "parse_log_time",
    "side_name", "side_sign", "tag_regex", "tag_value",
]

"""Column functions: cells, time formatting, names, binary frames and Avro."""

from changelake.functions.binary import binary_substring, frame_magic, frame_schema_id, payload_length
from changelake.functions.cells import cell_type, cell_value, cell_written, unwrap_cells
from changelake.functions.time import convert_time_fields, epoch_day_start_ms, format_epoch, millis_to_seconds

__all__ = [
    "binary_substring",
    "cell_type",
    "cell_value",
    "cell_written",
    "convert_time_fields",
    "epoch_day_start_ms",
    "format_epoch",
    "frame_magic",
    "frame_schema_id",
    "millis_to_seconds",
    "payload_length",
    "unwrap_cells",
]

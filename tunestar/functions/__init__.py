"""Column expressions used by every profile; all are built-in Spark functions, no UDFs."""

from tunestar.functions.columns import as_float32, as_int, label, run_uuid, utc_date_from_path
from tunestar.functions.time import (calendar_parts, ms_to_second, ms_to_timestamp, utc_date,
                                     weekday_index, weekday_name)

__all__ = ["as_float32", "as_int", "label", "run_uuid", "utc_date_from_path", "calendar_parts",
           "ms_to_second", "ms_to_timestamp", "utc_date", "weekday_index", "weekday_name"]

"""Column expressions used inside the operators; all run JVM-side, no UDFs."""

from tidelog.functions.codec import int32_from_bytes, int32_to_bytes, int64_from_bytes, int64_to_bytes, utf8_text
from tidelog.functions.json import DECODED, MALFORMED, TOMBSTONE, decode_json, encode_json
from tidelog.functions.text import java_split, lower_text, upper_text
from tidelog.functions.time import epoch_ms, local_instant, render_time, window_end, window_start

__all__ = [
    "int32_from_bytes", "int32_to_bytes", "int64_from_bytes", "int64_to_bytes", "utf8_text",
    "DECODED", "MALFORMED", "TOMBSTONE", "decode_json", "encode_json",
    "java_split", "lower_text", "upper_text",
    "epoch_ms", "local_instant", "render_time", "window_end", "window_start",
]

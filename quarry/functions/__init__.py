"""Column expressions shared by the operators."""

from quarry.functions.edges import edge_fields, field_count, is_edge
from quarry.functions.hashing import java_hash_shard, java_string_hash_masked
from quarry.functions.text import base_name, clean_words, code_points, tokens
from quarry.functions.weblog import (
    LENIENT_CAPTURE_PATTERN,
    LENIENT_LOG_PATTERN,
    LOG_TIME_FORMAT,
    STRICT_LOG_PATTERN,
    first_token,
    groups,
    matches,
    parse_time,
    request_method,
    request_path,
    to_bigint,
    utc_day,
    utc_hour,
)

__all__ = [
    "LENIENT_CAPTURE_PATTERN", "LENIENT_LOG_PATTERN", "LOG_TIME_FORMAT", "STRICT_LOG_PATTERN",
    "base_name", "clean_words", "code_points", "edge_fields", "field_count",
    "first_token", "groups", "is_edge", "java_hash_shard",
    "java_string_hash_masked", "matches", "parse_time", "request_method",
    "request_path", "to_bigint", "tokens", "utc_day", "utc_hour",
]

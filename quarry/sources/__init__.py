"""Sources (line tables, text files) and sinks (text, shards, sequence files)."""

from quarry.sources.files import read_documents, read_lines, read_ordered_lines
from quarry.sources.sinks import (
    guard_output,
    read_sequence_file,
    write_by_shard,
    write_kv_lines,
    write_lines,
    write_sequence_file,
    write_sharded,
)
from quarry.sources.tables import (
    access_log_lines,
    citation_lines,
    client_labels,
    corpus_lines,
    distinct_lines,
    ip_locations,
    read_table,
    stop_words,
)

__all__ = [
    "access_log_lines", "citation_lines", "client_labels", "corpus_lines",
    "distinct_lines", "guard_output", "ip_locations", "read_documents",
    "read_lines", "read_ordered_lines", "read_sequence_file", "read_table",
    "stop_words", "write_by_shard", "write_kv_lines", "write_lines",
    "write_sequence_file", "write_sharded",
]

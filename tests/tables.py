"""Build small input tables in a scratch folder for the tests."""

from __future__ import annotations

import os

SCHEMAS = {
    "corpus_lines": "file_path string, line_no bigint, line string",
    "access_log_lines": "log_file string, line_no bigint, line string",
    "citation_lines": "source_file string, line_no bigint, line string",
    "stop_words": "word string",
    "ip_locations": "prefix string, location string",
    "client_labels": "client string, is_bot boolean, labeled_at timestamp_ntz, label_source string",
}


def write_table(spark, folder: str, name: str, rows) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(path)
    return path


def lines_of(path: str, name: str, lines) -> list[tuple]:
    """Rows of one file: (path, 1-based line number, text)."""
    return [(path, i + 1, text) for i, text in enumerate(lines)]


def read_text_parts(folder: str) -> list[str]:
    """Lines of the part files of a text output, in file-name order."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def part_files(folder: str) -> dict[str, list[str]]:
    parts = {}
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                parts[name] = f.read().splitlines()
    return parts

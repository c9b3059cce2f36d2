"""Fill-in-the-middle forms of texts: a middle part moves to the end, behind markers.

A text is cut into lines, and its lines into a prefix, a middle and a suffix
by a hash of its id.  Form ``psm`` puts them as prefix, suffix, middle, form
``spm`` as suffix, prefix, middle, each behind its marker; ``plain`` leaves
the text as it is.

Texts travel as pieces of at most ``PIECE_BYTES`` bytes, keyed by text and
position in the output.  One shuffle brings the pieces of a text together, and
sorting within partitions puts them in output order, so that a task reads them
one after the other and never holds a whole text or a group of texts.
``restore`` reads the markers and sorts the same partitions again, back into
the order of the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.wordhash import slices, string_buffers

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Largest piece without its marker; an Arrow batch holds up to 10,000 pieces.
PIECE_BYTES = 16_384
# Place of each part in the original text.
_PLACE = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_PIECE_SCHEMA = ("row bigint, id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
                 "pieces int, position bigint, piece binary")


def _cuts(key: bytes, n: int) -> tuple[int, int, int, int]:
    """Lines before the middle, lines before the suffix, and two numbers below 100."""
    h = hashlib.sha256(key).digest()
    a, b, c, d = (int.from_bytes(h[k:k + 4], "big") for k in (0, 4, 8, 12))
    return min(a % (n + 1), b % (n + 1)), max(a % (n + 1), b % (n + 1)), c % 100, d % 100


def _cut(seed: int, percent: int, spm_percent: int):
    def rearrange(texts: pa.Array, ids: list, rows: list) -> pa.RecordBatch:
        data, at = string_buffers(texts)
        raw = data.tobytes()
        ends = np.flatnonzero(data == 10) + 1
        chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        marks = np.flatnonzero((data[:-2] == 60) & (data[2:] == 62) & np.isin(data[1:-1], (80, 83, 77)))
        lines, marked, bounds = np.searchsorted(ends, at, "right"), np.searchsorted(marks, at), at.tolist()
        out = []
        for k, (i, row) in enumerate(zip(ids, rows)):
            start, stop = bounds[k], bounds[k + 1]
            first, full = int(lines[k]), int(lines[k + 1] - lines[k])
            n = full + (stop > start and raw[stop - 1] != 10)
            low, high, chance, order = _cuts(b"%d:%s" % (seed, b"" if i is None else b"%d" % i), n)
            # A marker that begins in the last two bytes belongs to this text and the next.
            held = any(m + 3 <= stop for m in marks[marked[k]:marked[k + 1]][:1])
            if stop == start or held or chance >= percent:
                form, prefix, middle, parts = "plain", None, None, [(b"", start, stop)]
            else:
                a, b = (start if c == 0 else int(ends[first + c - 1]) if c <= full else stop for c in (low, high))
                prefix, middle = int(chars[a] - chars[start]), int(chars[b] - chars[a])
                parts = [(PREFIX, start, a), (SUFFIX, b, stop), (MIDDLE, a, b)]
                form = "psm"
                if order < spm_percent:
                    form, parts = "spm", [parts[1], parts[0], parts[2]]
            pieces = [(mark if c == a else b"") + raw[c:min(c + PIECE_BYTES, b)]
                      for mark, a, b in parts for c in range(a, max(b, a + 1), PIECE_BYTES)]
            out += [(row, i, n, form, prefix, middle, len(pieces), p, piece) for p, piece in enumerate(pieces)]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in _PIECE_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch["text"]):
                part = batch.slice(start, len(texts))
                start += len(texts)
                yield rearrange(texts, part["id"].to_pylist(), part["row"].to_pylist())
    return cut


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                   seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Pieces of the rearranged texts, each text's together and in output order.

    Columns: ``row`` (a number for each text), ``id``, ``n`` (lines), ``form``,
    ``prefix_chars`` and ``middle_chars`` (code points, null for plain texts),
    ``pieces`` (of this text), ``position`` and ``piece`` (UTF-8 bytes).

    ``percent`` of the texts are rearranged, ``spm_percent`` of those with the
    suffix first.  A text that is null, empty or holds a marker stays plain; a
    null text counts as empty.  Equal ids are cut alike, by their own lines; a
    null id counts as the empty string.  An empty table gives no rows.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("id"),
                        F.col(text_column).alias("text"))
    return (texts.mapInArrow(_cut(seed, percent, spm_percent), _PIECE_SCHEMA)
            .repartition("row").sortWithinPartitions("row", "position"))


def _marks_to_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = 0
    for batch in batches:
        pieces, positions = batch["piece"].to_pylist(), batch["position"].to_pylist()
        for k, (plain, piece) in enumerate(zip(batch["form"].to_numpy(zero_copy_only=False) == "plain", pieces)):
            if plain:
                place = 0
            elif piece[:3] in _PLACE:
                place, pieces[k] = _PLACE[piece[:3]], piece[3:]
            positions[k] += place << 40
        yield (batch.set_column(batch.schema.get_field_index("position"), "position", pa.array(positions, pa.int64()))
               .set_column(batch.schema.get_field_index("piece"), "piece", pa.array(pieces, pa.binary())))


def restore(pieces: DataFrame) -> DataFrame:
    """The pieces of the original texts, in their order, from those of rearranged texts.

    ``pieces`` come as ``fill_in_middle`` returns them, with any further
    columns.  They stay in their partitions.
    """
    return pieces.mapInArrow(_marks_to_places, pieces.schema).sortWithinPartitions("row", "position")


def with_digests(pieces: DataFrame, name: str) -> DataFrame:
    """Adds the SHA-256 of each text, in hex, to the last of its pieces; the others get null."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, running = 0, hashlib.sha256()
        for batch in batches:
            found = [None] * len(batch)
            for k, (total, piece) in enumerate(zip(batch["pieces"].to_pylist(), batch["piece"])):
                running.update(piece.as_buffer())
                seen += 1
                if seen == total:
                    found[k] = running.hexdigest()
                    seen, running = 0, hashlib.sha256()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(digest, f"{fields}, `{name}` string")


def joined_texts(pieces: DataFrame) -> DataFrame:
    """``row, id, form, text`` for each text, from its pieces in order."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            out = []
            for row, i, form, total, piece in zip(*(batch[c].to_pylist() for c in ("row", "id", "form", "pieces", "piece"))):
                parts.append(piece)
                if len(parts) == total:
                    out.append({"row": row, "id": i, "form": form, "text": b"".join(parts).decode()})
                    parts = []
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema(
                    [("row", pa.int64()), ("id", pa.int64()), ("form", pa.string()), ("text", pa.string())]))
    return pieces.mapInArrow(join, "row bigint, id bigint, form string, text string")

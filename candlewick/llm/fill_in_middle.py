"""Fill-in-the-middle training texts, assembled by a secondary sort.

A document is cut into lines and at two drawn places into prefix, middle and
suffix, which change places: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, or
``<S>`` suffix ``<P>`` prefix ``<M>`` middle.  Documents travel as pieces of
bounded size, dealt by document and sorted by their place in the output, so a
task streams them into the new text, or into its digest, one piece at a time.
To restore a document, the pieces of its output are told apart by their marks
and sorted again within the same task.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.llm.tables import stored
from candlewick.llm.textbytes import char_starts, texts

#: Longest piece, in bytes.
PIECE = 1 << 14
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: Sections in the order of the original text; the last one follows all pieces and closes a document.
SECTIONS = ("prefix", "middle", "suffix")
CLOSING = len(SECTIONS)

FACTS = "n long, form string, prefix_chars long, middle_chars long"


class Text:
    """Takes the place of a digest where the text itself is wanted."""

    def __init__(self) -> None:
        self.held = io.BytesIO()

    def update(self, piece: bytes) -> None:
        self.held.write(piece)

    def hexdigest(self) -> str:
        return self.held.getvalue().decode()


def draws(doc_id: Column, seed: int) -> Column:
    """Four 32-bit numbers that depend on the document's id and the seed alone; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


class Cuts(NamedTuple):
    """Lines of each document, and the byte and the count of code points at which its prefix and its middle end."""

    lines: np.ndarray
    ends: tuple[np.ndarray, np.ndarray]
    chars: tuple[np.ndarray, np.ndarray]


def cuts(data: np.ndarray, offsets: np.ndarray, drawn: np.ndarray) -> Cuts:
    """Cut every text after two drawn numbers of lines."""
    first, last = offsets[:-1], offsets[1:]
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, first)
    whole = np.searchsorted(breaks, last) - before
    open_end = np.zeros(len(first), bool)
    some = last > first
    open_end[some] = data[last[some] - 1] != 10
    lines = whole + open_end
    units = np.sort(drawn[:, :2] % (lines[:, None] + 1), axis=1)
    chars = np.concatenate([[0], np.cumsum(char_starts(data))])
    ends = []
    for count in units.T:
        end = np.where(count == lines, last, first)
        inner = (count > 0) & (count < lines)
        end[inner] = breaks[before[inner] + count[inner] - 1] + 1
        ends.append(end)
    return Cuts(lines, (ends[0], ends[1]), (chars[ends[0]] - chars[first], chars[ends[1]] - chars[ends[0]]))


def _pieces(batches: Iterator[pa.RecordBatch], changed_percent: int, suffix_first_percent: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The pieces of every document's output; the first carries what is known of the document."""
    row = TaskContext.get().partitionId() << 40
    for rows, data, offsets in texts(batches):
        drawn = np.array(rows.column("drawn").to_pylist(), np.int64).reshape(-1, 4)
        lines, (prefix, middle), (prefix_chars, middle_chars) = cuts(data, offsets, drawn)
        plain = rows.column("marked").to_numpy(zero_copy_only=False) | (offsets[1:] == offsets[:-1]) | (drawn[:, 2] % 100 >= changed_percent)
        suffix_first = drawn[:, 3] % 100 < suffix_first_percent
        held, out = data.tobytes(), []
        for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
            row += 1
            first, last = int(offsets[k]), int(offsets[k + 1])
            if plain[k]:
                form, parts = "plain", [("", first, last)]
                facts = (int(lines[k]), form, None, None)
            else:
                form = "spm" if suffix_first[k] else "psm"
                spans = {"prefix": (first, int(prefix[k])), "middle": (int(prefix[k]), int(middle[k])), "suffix": (int(middle[k]), last)}
                parts = [(MARKS[name], *spans[name]) for name in ORDERS[form]]
                facts = (int(lines[k]), form, int(prefix_chars[k]), int(middle_chars[k]))
            place = 0
            for mark, start, end in parts:
                piece = mark.encode() + held[start : min(end, start + PIECE)]
                out.append((doc_id, row, place, piece, *(facts if place == 0 else (None,) * 4)))
                place += 1
                for more in range(start + PIECE, end, PIECE):
                    out.append((doc_id, row, place, held[more : min(end, more + PIECE)], None, None, None, None))
                    place += 1
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)


def _assembled(batches: Iterator[pa.RecordBatch], sink: type, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Stream sorted pieces into each document's output, and hand them on under their place in the original."""
    marks = {mark.encode(): SECTIONS.index(name) for name, mark in MARKS.items()}
    size = len(next(iter(marks)))
    doc, row, facts, output, section = None, None, None, None, 0
    for batch in batches:
        out = []
        names = ("doc_id", "row", "place", "piece", "n", "form", "prefix_chars", "middle_chars")
        for doc_id, own, place, piece, *known in zip(*(batch.column(name).to_pylist() for name in names), strict=True):
            if own != row:
                if output is not None:
                    out.append((doc, row, CLOSING, 0, None, *facts, output.hexdigest()))
                doc, row, facts, output, section = doc_id, own, known, sink(), 0
            output.update(piece)
            if facts[1] != "plain" and piece[:size] in marks:
                section, piece = marks[piece[:size]], piece[size:]
            out.append((None, row, section, place, piece, None, None, None, None, None))
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema) if out else pa.RecordBatch.from_pylist([], schema)
    if output is not None:
        yield pa.record_batch([pa.array([value], kind) for value, kind in zip((doc, row, CLOSING, 0, None, *facts, output.hexdigest()), schema.types, strict=True)], schema=schema)


def _restored(batches: Iterator[pa.RecordBatch], sink: type) -> Iterator[pa.RecordBatch]:
    """Stream the pieces of each original text; the closing record gives the document's row."""
    original = sink()
    for batch in batches:
        closing, found = [], []
        for place, (section, piece) in enumerate(zip(batch.column("section").to_pylist(), batch.column("piece").to_pylist(), strict=True)):
            if section == CLOSING:
                closing.append(place)
                found.append(original.hexdigest())
                original = sink()
            else:
                original.update(piece)
        rows = batch.take(pa.array(closing, pa.int64()))
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        yield pa.record_batch([*(rows.column(name) for name in names), pa.array(found, pa.string())], [*names, "restored"])


def fill_in_middle(docs: DataFrame, seed: int = 7, changed_percent: int = 100, suffix_first_percent: int = 50, digests: bool = False) -> DataFrame:
    """Each document of (doc_id, text) with its sections rearranged: doc_id, n, form, prefix_chars, middle_chars, output, restored.

    ``n`` counts lines.  ``form`` is 'psm' or 'spm', or 'plain' for a text that
    stays as it is: an empty or null one, one that holds a mark itself, or one
    beyond ``changed_percent``.  The sizes of prefix and middle are in code
    points, null for a plain text.  ``restored`` is the original, rebuilt from
    ``output``.  With ``digests`` both texts come as SHA-256 of their UTF-8
    bytes, and no task holds more than a piece of them.  Every row gives one
    row; repeated rows are rearranged alike, other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.lit(False)
    for mark in MARKS.values():
        marked = marked | text.contains(mark)
    inputs = docs.select("doc_id", text.alias("text"), draws(F.col("doc_id"), seed).alias("drawn"), marked.alias("marked"))
    sink = hashlib.sha256 if digests else Text

    def schema(columns: str) -> StructType:
        return StructType([inputs.schema["doc_id"], *StructType.fromDDL(columns)])

    def arrow(kind: StructType) -> pa.Schema:
        from pyspark.sql.pandas.types import to_arrow_schema

        return to_arrow_schema(kind)

    pieced = schema(f"row long, place int, piece binary, {FACTS}")
    placed = schema(f"row long, section int, place int, piece binary, {FACTS}, output string")
    piece_schema, place_schema = arrow(pieced), arrow(placed)
    pieces = inputs.mapInArrow(lambda batches: _pieces(batches, changed_percent, suffix_first_percent, piece_schema), pieced)
    in_output = pieces.repartition("doc_id").sortWithinPartitions("row", "place")
    rearranged = in_output.mapInArrow(lambda batches: _assembled(batches, sink, place_schema), placed)
    in_original = rearranged.sortWithinPartitions("row", "section", "place")
    return in_original.mapInArrow(lambda batches: _restored(batches, sink), schema(f"{FACTS}, output string, restored string"))


def rearrange_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    found = fill_in_middle(stored(spark, root, "documents"), digests=True)
    return found.withColumnsRenamed({"output": "output_sha256", "restored": "restored_sha256"})

"""Fill-in-the-middle training texts: prefix, suffix and middle of a text rearranged around markers.

Every byte of a batch moves by some displacement.  The displacement changes
only where a part begins, so those changes are entered in a difference array,
its running sum gives the displacement of each byte, and one scatter writes
all outputs.  Restoring finds the markers, derives the same displacements and
gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.textarrays import SPACE, Slab, slabs

FORMS = ("plain", "psm", "spm")  # the text as it is; prefix, suffix, middle; suffix, prefix, middle
MARKS = {"P": b"<P>", "S": b"<S>", "M": b"<M>"}  # before prefix, suffix and middle
ORDER = {1: "PSM", 2: "SPM"}
MARK = 3  # bytes of a marker


def _marks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where markers stand, in order; none reaches over the end of a text."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, np.int64)
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], [ord(c) for c in MARKS])]
    return at[bounds[np.searchsorted(bounds, at, side="right")] >= at + MARK]


def _displacements(size: int, starts: np.ndarray, to: np.ndarray) -> np.ndarray:
    """New place of each of ``size`` bytes, when the part from ``starts[k]`` to the next start moves to ``to[k]``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(to - starts, prepend=0))
    return np.arange(size) + np.cumsum(change[:size])


def _unit_cuts(slab: Slab, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the bytes at which its middle and its suffix start.

    A unit is a word with the white space before it; white space at the end of a text is one more.
    """
    solid = ~SPACE[slab.data]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    full = slab.bounds[1:] > slab.bounds[:-1]
    ends_at = slab.bounds[1:][full] - 1
    last[ends_at] = True
    ends = np.flatnonzero(last) + 1
    first = np.searchsorted(ends, slab.bounds, side="right")
    units = np.diff(first)
    chosen = np.sort(np.stack([d % (units + 1) for d in draws]), axis=0)
    ends = np.append(ends, 0)
    return units, *(np.where(c > 0, ends[first[:-1] + c - 1], slab.bounds[:-1]) for c in chosen)


def rearrange(slab: Slab, form: np.ndarray, middle: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of a slab end to end, and their bounds; ``middle`` and ``suffix`` are the bytes where these parts start."""
    start, end = slab.bounds[:-1], slab.bounds[1:]
    bounds = np.concatenate([[0], np.cumsum(end - start + np.where(form > 0, 3 * MARK, 0))])
    base, size = bounds[:-1], {"P": middle - start, "M": suffix - middle, "S": end - suffix}
    to = {part: base + (size["P"] * (part != "P") + size["M"] * (part == "S")) for part in "PMS"}
    out = np.empty(bounds[-1], np.uint8)
    for code, order in ORDER.items():
        here, at = form == code, base
        for part in order:
            for k, letter in enumerate(MARKS[part]):
                out[at[here] + k] = letter
            to[part] = np.where(here, at + MARK, to[part])
            at = at + MARK + size[part]
    starts = np.stack([start, middle, suffix], axis=1).ravel()
    out[_displacements(len(slab.data), starts, np.stack([to[p] for p in "PMS"], axis=1).ravel())] = slab.data
    return out, bounds


def restore(slab: Slab, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that :func:`rearrange` made the slab from, end to end, and their bounds."""
    start, end = slab.bounds[:-1], slab.bounds[1:]
    bounds = np.concatenate([[0], np.cumsum(end - start - np.where(form > 0, 3 * MARK, 0))])
    marks = _marks(slab.data, slab.bounds)
    moved = np.flatnonzero(form > 0)
    marks = marks[form[np.searchsorted(slab.bounds, marks, side="right") - 1] > 0].reshape(-1, 3)
    source = {part: start.copy() for part in "PMS"}
    size = {"P": end - start, "M": np.zeros_like(start), "S": np.zeros_like(start)}
    stops = np.column_stack([marks[:, 1:], end[moved]])
    for code, order in ORDER.items():
        here = form[moved] == code
        for k, part in enumerate(order):
            source[part][moved[here]] = marks[here, k] + MARK
            size[part][moved[here]] = stops[here, k] - marks[here, k] - MARK
    starts = np.stack([bounds[:-1], bounds[:-1] + size["P"], bounds[:-1] + size["P"] + size["M"]], axis=1).ravel()
    return slab.data[_displacements(bounds[-1], starts, np.stack([source[p] for p in "PMS"], axis=1).ravel())], bounds


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def _letters(slab: Slab, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points between two bytes."""
    sums = np.concatenate([[0], np.cumsum((slab.data & 0xC0) != 0x80)])
    return sums[ends] - sums[starts]


def _mapped(df: DataFrame, run: Callable[[pa.RecordBatch, Slab], list[pa.Array]], columns: str) -> DataFrame:
    """``row`` (the first column) and new ``columns`` for each row; ``run`` gets a slab of the texts in the second."""
    names = ["row", *(c.split()[0] for c in columns.split(", "))]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column(1)):
                part = batch.slice(slab.first_row, slab.rows)
                yield pa.RecordBatch.from_arrays([part.column(0), *run(part, slab)], names)

    return df.mapInArrow(step, f"row {df.schema[0].dataType.simpleString()}, {columns}")


def fill_in_middle(docs: DataFrame, keep: list[str], id_column: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """The columns ``keep`` of every row as the struct ``row``, with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, ``spm_percent`` of these with the
    suffix first.  A text is cut after whole units (a word with the white
    space before it).  What happens to a row depends on ``seed`` and its id
    alone, so rows with equal ids are cut at the same random numbers; a null
    id counts as an empty one.  Null texts count as empty.  Empty texts and
    those that contain a marker stay ``plain``.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    number = [F.conv(F.substring("draws", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k}") for k in range(4)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text).alias("text"), draws.alias("draws")).select("row", "text", *number)

    def run(part: pa.RecordBatch, slab: Slab) -> list[pa.Array]:
        h = [part.column(k).to_numpy() for k in range(2, 6)]
        units, middle, suffix = _unit_cuts(slab, (h[0], h[1]))
        form = np.where(h[2] % 100 >= percent, 0, np.where(h[3] % 100 < spm_percent, 2, 1))
        form[np.diff(slab.bounds) == 0] = 0
        form[np.searchsorted(slab.bounds, _marks(slab.data, slab.bounds), side="right") - 1] = 0
        plain = form == 0
        chars = [pa.array(_letters(slab, a, b), mask=plain) for a, b in ((slab.bounds[:-1], middle), (middle, suffix))]
        return [pa.array(units), pa.array(np.array(FORMS, object)[form], pa.string()), *chars, _strings(*rearrange(slab, form, middle, suffix))]

    return _mapped(rows, run, "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(outputs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` as the struct ``row`` and the original ``text``, from the columns ``output`` and ``form`` alone."""
    rows = outputs.select(F.struct(*keep).alias("row"), "output", "form")

    def run(part: pa.RecordBatch, slab: Slab) -> list[pa.Array]:
        form = np.array([FORMS.index(f) for f in part.column(2).to_pylist()])
        return [_strings(*restore(slab, form))]

    return _mapped(rows, run, "text string")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every row of ``documents`` is rearranged, with digests of the output and of the text restored from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    out = fill_in_middle(docs, ["doc_id"]).select("row.doc_id", "*").withColumn("output_sha256", F.sha2(F.col("output").cast("binary"), 256))
    return restored(out, columns).select("row.*", F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"))

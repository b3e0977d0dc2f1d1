"""Document fingerprints by winnowing: a thin, position-true selection of the rolling hashes of a text.

All runs of 16 characters are hashed. Of every 32 neighbouring hashes the smallest is chosen, the last
of them if several are equal. So two texts that share 47 characters in a row (16 + 32 - 1) always share
a chosen hash, whatever surrounds the passage, and its place in both texts is known.

A fingerprint is a string: Base64 of 5 bytes per chosen hash, 4 for the hash and 1 for the distance
from the place before, which is never above 32. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rivulet.llm.frames import map_arrow

GRAM, WINDOW = 16, 32
# windows handled at once, which bounds the memory for very long texts
BLOCK = 1 << 20
# rows whose fingerprints are returned at once
ROWS = 1_000
CHOSEN = np.dtype([("hash", "<u4"), ("gap", "u1")])
_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of every run of ``size`` characters.

    The hash of a run is put together from those of its two halves, so a few steps cover all runs.
    """
    runs, span, whole, done = codes.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if size & span:
            if whole is None:
                whole = runs
            else:
                tail = runs[done:]
                whole = whole[:len(tail)] * np.uint64(pow(_BASE, span, 1 << 64)) + tail
            done += span
        if done == size:
            break
        runs = runs[:-span] * np.uint64(pow(_BASE, span, 1 << 64)) + runs[span:]
        span *= 2
    return ((whole ^ (whole >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places (in characters, from 0) and 32-bit hashes that a text's windows choose.

    A text shorter than ``gram`` counts as one run, and one with fewer runs than ``window`` as one
    window. An empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    gram = min(gram, len(codes))
    runs = len(codes) - gram + 1 if len(codes) else 0
    window = min(window, runs)
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for low in range(0, runs - window + 1 if runs else 0, BLOCK):
        at = np.arange(min(BLOCK + window - 1, runs - low), dtype=np.uint64)
        rolled = rolling_hashes(codes[low:low + len(at) + gram - 1], gram)
        # the hash above, the place counted down below: the smallest number is the last of the smallest hashes
        least, width = (rolled << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - at), 1
        while width < window:
            step = min(width, window - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        least = least[np.concatenate([[True], least[1:] != least[:-1]])]
        places.append(low + (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64))
        hashes.append((least >> np.uint64(32)).astype(np.uint32))
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    fresh = np.diff(places, prepend=-1) > 0
    return places[fresh], hashes[fresh]


def pack(places: np.ndarray, hashes: np.ndarray) -> str:
    """Chosen places and hashes as a fingerprint string."""
    chosen = np.empty(len(places), CHOSEN)
    chosen["hash"], chosen["gap"] = hashes, np.diff(places, prepend=0)
    return base64.b64encode(chosen.tobytes()).decode("ascii")


def unpack(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a fingerprint string."""
    chosen = np.frombuffer(base64.b64decode(fingerprint), CHOSEN)
    return np.cumsum(chosen["gap"], dtype=np.int64), chosen["hash"]


def likeness(a: str, b: str) -> float:
    """Shared different hashes of two fingerprints over all of them, 0 to 1; 1 for equal ones."""
    if a == b:
        return 1.0
    a, b = (set(unpack(x)[1].tolist()) for x in (a, b))
    return len(a & b) / len(a | b)


def compare_texts(frame: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Replace text columns by their fingerprints, and tell how alike those of a row are.

    ``text`` becomes ``fingerprint``, each other column NAME becomes ``NAME_fingerprint``, and
    ``near_NAME`` is its likeness to the first. A null text counts as empty; where another column is
    null, both of its results are. All other columns stay. Whole texts are read, one at a time.
    """
    carried = [f for f in frame.schema.fields if f.name not in (text, *others)]
    results = [("fingerprint", StringType())] + [x for name in others for x in ((f"{name}_fingerprint", StringType()), (f"near_{name}", DoubleType()))]
    schema = StructType(carried + [StructField(name, kind) for name, kind in results])
    types = [pa.string() if kind == StringType() else pa.float64() for _, kind in results]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part, rows = batch.slice(low, ROWS), []
                for first, *rest in zip(*(part.column(i) for i in range(len(others) + 1))):
                    row = [pack(*winnow(first.as_py() or ""))]
                    for other in (x.as_py() for x in rest):
                        mark = None if other is None else pack(*winnow(other))
                        row += [mark, None if mark is None else likeness(row[0], mark)]
                    rows.append(row)
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(part.columns[len(others) + 1:] + columns, schema.names)

    return map_arrow(frame.select(text, *others, *[f.name for f in carried]), compare, schema)

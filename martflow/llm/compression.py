"""Quality rules on how well a text compresses.

Repetitive text compresses far better than prose, and encoded or random data
far worse. The ratio of bytes to zstandard-compressed bytes is taken over the
whole text and over fixed chunks, the last of which may be shorter. Each must lie
in a band that depends on its length, since longer texts compress better. A text
fails when its whole ratio is out of band, or when chunks with more than
``MAX_BAD_CHUNKS`` of its bytes are.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many bytes: the lowest and highest ratio of acceptable text. Below
# 64 bytes the frame's own overhead decides, so such texts always pass.
BANDS = (
    (64, 0.0, float("inf")),
    (256, 0.75, 2.5),
    (1024, 1.15, 3.0),
    (4096, 1.35, 3.5),
    (16384, 1.4, 4.0),
    (float("inf"), 1.4, 4.5),
)
CHUNK_BYTES = 2048
MAX_BAD_CHUNKS = 0.3
LEVEL = 3
SYMBOLS = b"#*$%&|<>"

_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "zstd_ratio double, bad_chunks double, in_band boolean"
)


def ratio(data: bytes, compress) -> float:
    return len(data) / len(compress(data))


def in_band(n_bytes: int, value: float) -> bool:
    low, high = next((low, high) for most, low, high in BANDS if n_bytes <= most)
    return low <= value <= high


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a three-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measures(text: bytes, compress) -> tuple:
    """The row's figures, in the order of the schema."""
    words = text.split()
    spaces = sum(map(text.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    lines = [line for line in text.split(b"\n") if line.strip()]
    whole = ratio(text, compress) if text else 0.0
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    bad = sum(len(c) for c in chunks if not in_band(len(c), ratio(c, compress))) / len(text) if len(chunks) > 1 else 0.0
    return (
        len(words),
        len(text.decode()) - spaces,
        sum(text.count(b) for b in (SYMBOLS[i : i + 1] for i in range(len(SYMBOLS)))),
        len(lines) - len(set(lines)),
        repeated_words(words),
        whole,
        bad,
        not text or (in_band(len(text), whole) and bad <= MAX_BAD_CHUNKS),
    )


def _measure(batches):
    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    for batch in batches:
        rows = [measures(text or b"", compress) for text in batch.column(1).to_pylist()]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=["doc_id", *names])


def compression_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id as ``doc_id``, counts of words, characters,
    symbols and repeats, the compression ratios, and ``in_band``, the verdict.

    NULL counts as empty, and an empty text is in band. Rows are independent:
    NULL ids and repeated rows each get their own row; other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_measure, f"doc_id {kind}, {_SCHEMA}")

"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats a run of consecutive words of a
benchmark item. Every window of words is represented by the smallest hash of
the shorter word runs inside it. Equal windows have equal smallest hashes
wherever they stand, so comparing these fingerprints finds every shared window;
the words themselves then confirm each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored
from tidemark.llm.words import LETTERS_AND_DIGITS, WordHashes, grams, mix

# Size of the filter sent to every task: 2^24 bits are 2 MB, whatever the benchmark's size.
FILTER_BITS = 24


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS_AND_DIGITS).split()


def window_fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the smallest hash of the word runs half as long inside it."""
    run = (length + 1) // 2
    smallest = grams(hashes, run)
    reach, missing = 1, length - run
    while missing > 0:
        step = min(reach, missing)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach, missing = reach + step, missing - step
    return mix(smallest + np.uint64(length))


def _item_windows(window: int):
    schema = pa.schema([("item_id", pa.string()), ("length", pa.int32()), ("fingerprint", pa.int64()), ("words", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, lengths, prints, texts = [], [], [], []
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = _words(text)
                length = min(window, len(words))
                if not length:
                    continue
                found = window_fingerprints(hashes.of(words), length).view(np.int64).tolist()
                ids += [item_id] * len(found)
                lengths += [length] * len(found)
                prints += found
                texts += [b" ".join(words[i:i + length]) for i in range(len(found))]
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip((ids, lengths, prints, texts), schema, strict=True)], schema=schema)

    return run


def _suspects(lengths: list[int], bits: np.ndarray):
    """Per document: its number of words, and the windows whose fingerprint the benchmark may hold."""
    hit = pa.struct([("start", pa.int64()), ("length", pa.int32()), ("words", pa.binary())])
    schema = pa.schema([("n_words", pa.int64()), ("suspects", pa.list_(hit))])
    mask = np.uint64((1 << FILTER_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = _words(text.as_py())
                ids, own = hashes.of(words), []
                for length in lengths:
                    if len(words) >= length:
                        slot = window_fingerprints(ids, length) & mask
                        held = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1
                        own += [{"start": i, "length": length, "words": b" ".join(words[i:i + length])} for i in np.flatnonzero(held).tolist()]
                counts.append(len(words))
                found.append(own)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, schema.field(1).type)],
                                  names=[batch.schema.names[0], "n_words", "suspects"])

    return run


def _filter(windows: DataFrame) -> np.ndarray:
    """The fingerprints' low bits as a bitmap. Spark folds it to at most 2^18 words of 64 bits first."""
    slot = F.col("fingerprint").bitwiseAND((1 << FILTER_BITS) - 1)
    folded = (windows.groupBy(F.shiftright(slot, 6).alias("word"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(fingerprint & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    return bits.view(np.uint8)


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", window: int = 10) -> DataFrame:
    """Find benchmark passages in documents.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII
    characters. An item's windows are its runs of ``window`` words; an item with
    fewer words is one window, an item without words has none.

    Returns one row per document: the id column, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window) and ``items`` (ids, as sorted text, of the
    items that have occurring windows). Null or empty texts have no words and no
    hits; items with a null id count as hits but are not listed. Other columns
    are ignored, whatever their names.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    windows = stored(
        benchmark.select(F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column).cast("binary").alias("text"))
        .mapInArrow(_item_windows(window), "item_id string, length int, fingerprint long, words binary").distinct(), "item-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most `window` values
    scanned = stored(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
        .mapInArrow(_suspects(lengths, _filter(windows)),
                    f"id {id_type}, n_words long, suspects array<struct<start:long,length:int,words:binary>>"), "suspect-windows")

    hits = (scanned.where(F.size("suspects") > 0).select("id", F.inline("suspects"))
            .join(windows.select("item_id", "words"), "words")
            .select("id", "item_id", "start", (F.col("start") + F.col("length")).alias("end")))
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("reached", F.lit(0))))
    per_document = (hits.withColumn("reached", F.max("end").over(before)).groupBy("id")
                    .agg(F.sum(covered).alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    return (scanned.select("id", "n_words").join(per_document, "id", "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))

"""Byte-level BPE encoding and decoding.

A text is cut into pieces by a split pattern, and the pieces' bytes are merged
pair by pair, always the leftmost pair of lowest rank. Many pieces are merged
together: those of similar length form a padded matrix in which every row
merges one pair each round and so loses one column. Pairs are looked up in a
hash table built from the ranks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, words, numbers and symbols with a leading space, and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Distinct parts of texts kept per task before the cache starts anew, and texts encoded at a time.
CACHED_PARTS, TEXTS_TOGETHER = 400_000, 500
# Pieces merged together; longer pieces (in bytes) are merged alone.
ROWS_TOGETHER, LONG_PIECE = 4_000, 256
_NONE = np.int32(2**31 - 1)
# Stands for "no such pair" in the matrix, where a rank and its place share 31 bits; vocabularies are smaller.
_FREE = np.int32(2**23 - 1)


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a file of lines ``base64(token) rank``."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class Encoder:
    """The vocabulary with its pair table; small (a few MB) and sent to every task once."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {token: i for i, token in enumerate(tokens)}
        self.of_byte = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        pairs = {(rank[t[:i]] << 32) | rank[t[i:]]: r for r, t in enumerate(tokens) for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank}
        keys, merged = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        self.shift = np.uint64(64 - (2 * len(keys)).bit_length())
        self.keys = np.full((1 << (64 - int(self.shift))) + 256, -1, np.int64)
        self.merged = np.full(len(self.keys), _NONE, np.int32)
        slot = self._slot(keys)
        self.probes = 0
        while len(keys):  # each round places the first key that wants a free slot; the others try the next slot
            self.probes += 1
            free = self.keys[slot] == -1
            _, first = np.unique(np.where(free, slot, -1), return_index=True)
            first = first[free[first]]
            self.keys[slot[first]], self.merged[slot[first]] = keys[first], merged[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, merged, slot = keys[rest], merged[rest], slot[rest] + 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank, and so id, of each joined pair; a large number where there is no such token."""
        keys = (left.astype(np.int64) << 32) | right
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.merged[slot], _NONE)
        left_over = np.flatnonzero((out == _NONE) & (self.keys[slot] != -1))
        for probe in range(1, self.probes):
            if not len(left_over):
                break
            at = slot[left_over] + probe
            out[left_over] = np.where(self.keys[at] == keys[left_over], self.merged[at], _NONE)
            left_over = left_over[(out[left_over] == _NONE) & (self.keys[at] != -1)]
        return out

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        start = np.cumsum(length) - length
        flat = np.frombuffer(b"".join(pieces) + bytes(LONG_PIECE), np.uint8)
        places, counts, ids = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        for i in np.flatnonzero(length > LONG_PIECE).tolist():
            ids.append(self._merge_long(self.of_byte[flat[start[i]:start[i] + length[i]]]))
            places.append(np.array([i]))
            counts.append(np.array([len(ids[-1])]))
        width = np.where(length > LONG_PIECE, 0, -(-length // 4) * 4)
        for size in np.unique(width[width > 0]).tolist():
            members = np.flatnonzero(width == size)
            for some in np.split(members, range(ROWS_TOGETHER, len(members), ROWS_TOGETHER)):
                for place, count, merged in self._merge_rows(flat[start[some] + np.arange(size)[:, None]], length[some]):
                    places.append(some[place])
                    counts.append(count)
                    ids.append(merged)
        place, count, packed = np.concatenate(places), np.concatenate(counts), np.concatenate(ids).astype("<u4").tobytes()
        first, last = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        last[place] = 4 * np.cumsum(count)
        first[place] = last[place] - 4 * count
        return [packed[i:j] for i, j in zip(first.tolist(), last.tolist(), strict=True)]

    def _merge_rows(self, raw: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge pieces that stand side by side in a padded matrix, a piece to a column, so every step runs over whole lines.

        Yields, for the pieces finished in each round, their columns, numbers of ids and joined ids.
        """
        ids, place, line = self.of_byte[raw], np.arange(raw.shape[1]), np.arange(len(raw))[:, None]
        ranks = np.minimum(self.merge_of(ids[:-1].ravel(), ids[1:].ravel()), _FREE).reshape(len(raw) - 1, -1)
        ranks[line[1:] >= length] = _FREE
        while len(place):
            lowest = (ranks * LONG_PIECE + line[:len(ranks)]).min(axis=0) if len(ranks) else np.full(len(place), _FREE * LONG_PIECE)
            done = lowest >= _FREE * LONG_PIECE
            if done.any():
                yield place[done], length[done], ids[:, done].T[(line[:len(ids)] < length[done]).T]
                going = ~done
                ids, ranks, length, place, lowest = ids[:, going], ranks[:, going], length[going], place[going], lowest[going]
                if not len(place):
                    break
            at, piece = lowest % LONG_PIECE, np.arange(len(place))
            ids = np.where(line[:len(ids) - 1] <= at, ids[:-1], ids[1:])
            ids[at, piece] = lowest // LONG_PIECE
            ranks = np.where(line[:len(ranks) - 1] < at, ranks[:-1], ranks[1:])
            length = length - 1
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at + 1 < length)
            ranks[at[before] - 1, before] = np.minimum(self.merge_of(ids[at[before] - 1, before], ids[at[before], before]), _FREE)
            ranks[at[after], after] = np.minimum(self.merge_of(ids[at[after], after], ids[at[after] + 1, after]), _FREE)

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece: merge all places of the lowest pair at once, unless that would bring up a lower pair in between."""
        ranks = self.merge_of(ids[:-1], ids[1:])
        while len(ranks) and (lowest := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == lowest)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(at - at[run]) % 2 == 0]  # in a run of one repeated token every other pair merges
            new = np.full(len(at), lowest, np.int32)
            beside = [self.merge_of(ids[at[at > 0] - 1], new[at > 0]), self.merge_of(new[at + 2 < len(ids)], ids[at[at + 2 < len(ids)] + 2]),
                      self.merge_of(new[:1], new[:1])]
            if min(x.min() for x in beside if len(x)) < lowest:
                at = at[:1]
            ids[at] = lowest
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            changed = at - np.arange(len(at))
            ids, ranks = ids[keep], ranks[keep[1:]]
            for near in (changed[changed > 0] - 1, changed[changed < len(ids) - 1]):
                ranks[near] = self.merge_of(ids[near], ids[near + 1])
        return ids


class _Splitter:
    """Cuts texts into parts that encode alike wherever they stand, so each distinct part is encoded once.

    A space after a character that is not white space always starts a new
    piece, so such texts are cut at their spaces, which is quick. The other
    texts are cut by the split pattern itself.
    """

    def __init__(self, pattern: str, encoder: Encoder):
        self.pieces, self.encoder, self.known = regex.compile(pattern).findall, encoder, {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [self.pieces(t) if "\0" in t else t.replace(" ", "\0 ").split("\0") for t in texts]
        distinct = set().union(*parts)
        if spaced := {part for part in distinct if part[-1:].isspace()}:
            parts = [own if spaced.isdisjoint(own) else self.pieces(t) for t, own in zip(texts, parts, strict=True)]
            distinct = set().union(*parts)
        if len(self.known) > CACHED_PARTS:
            self.known = {"": b""}
        new = [part for part in distinct if part not in self.known]
        if spaced:
            self._learn([[part] for part in new if part[-1:].isspace()])  # pieces already
            new = [part for part in new if not part[-1:].isspace()]
        self._learn([self.pieces(part) for part in new if part[:1] != " "])
        # Parts that start with their only space can be cut together: each such space starts the next part.
        together = self.pieces("".join([part for part in new if part[:1] == " "]))
        starts = [i for i, piece in enumerate(together) if piece[0] == " "]
        self._learn([together[i:j] for i, j in pairwise([*starts, len(together)])])
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]

    def _learn(self, parts: list[list[str]]) -> None:
        """Remember the ids of parts, each given as its pieces."""
        single = [piece for piece in set().union(*parts) if piece not in self.known]
        self.known.update(zip(single, self.encoder.encode_pieces([piece.encode() for piece in single]), strict=True))
        for own in parts:
            if len(own) > 1:
                self.known["".join(own)] = b"".join([self.known[piece] for piece in own])


def _encode(encoder, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _Splitter(pattern, encoder.value)
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_TOGETHER):
                batch = whole.slice(start, TEXTS_TOGETHER)
                ids = splitter.encode([text or "" for text in batch.column(1).to_pylist()])
                yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=[batch.schema.names[0], "token_ids"])

    return run


def _decode(encoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = encoder.value.tokens.__getitem__
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_TOGETHER):
                batch = whole.slice(start, TEXTS_TOGETHER)
                texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column(1).to_pylist()]
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return run


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(df: DataFrame, encoder, *, id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode whole texts; ``encoder`` is a broadcast ``Encoder``.

    Returns the id column and ``token_ids``: the ids as little-endian unsigned
    32-bit integers (``numpy.frombuffer(x, "<u4")``), empty for null and empty
    texts. Strings that look like special tokens are ordinary text. Other
    columns are ignored, whatever their names.
    """
    id_type = df.schema[id_column].dataType.simpleString()
    return df.select(id_column, F.col(text_column).cast("string").alias("_text")).mapInArrow(
        _encode(encoder, pattern), f"`{id_column}` {id_type}, token_ids binary")


def decode_ids(df: DataFrame, encoder, *, id_column: str = "doc_id", ids_column: str = "token_ids") -> DataFrame:
    """Decode ids packed as by ``encode_texts``; adds ``decoded``, the text's bytes (null ids decode to none)."""
    id_type = df.schema[id_column].dataType.simpleString()
    return df.select(id_column, ids_column).mapInArrow(_decode(encoder), f"`{id_column}` {id_type}, `{ids_column}` binary, decoded binary")

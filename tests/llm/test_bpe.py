"""The byte-pair encoder against the tiktoken library."""

import base64
import random

import numpy as np
import tiktoken

from tests.llm.small import documents
from tidemark.llm import bpe

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def texts():
    rng = random.Random(5)
    yield from ["", None, " ", "  ", "a", "<|endoftext|> it's we'LL", "a" * 3000, "ab" * 900 + "\n\n  \n x", "\x1c\x1d\x00 \x85  a\xa0b", " " * 300 + "x  ", "日本語" * 200]
    yield "".join(rng.choice("aehinost") for _ in range(4000))  # one long word
    yield "word, " * 20_000
    for _ in range(200):
        yield "".join(rng.choice([" ", " ", "\n", "a", "b'", "s", "'ll", "　", "\x0b", "9", "²", "_", "!", "é", "😀"]) for _ in range(rng.randrange(60)))


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    tokens = bpe.read_ranks(bpe.default_rank_file())
    peer = tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = list(enumerate(texts()))
    encoder = spark.sparkContext.broadcast(bpe.Encoder(tokens))
    df = bpe.decode_ids(bpe.encode_texts(documents(spark, rows), encoder), encoder)
    got = {r.doc_id: r for r in df.collect()}
    for i, text in rows:
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == peer.encode_ordinary(text or ""), repr(text)[:80]
        assert got[i].decoded == (text or "").encode()
    assert bpe.encode_texts(documents(spark, rows).limit(0), encoder).count() == 0


def test_a_tiny_vocabulary_with_low_ranks_inside_long_tokens(tmp_path):
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"aab", b"ab", b"aa", b"abab", b"aaaa"]
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    encoder = bpe.Encoder(bpe.read_ranks(str(tmp_path / "ranks")))
    peer = tiktoken.Encoding("peer", pat_str=r"(?s).+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(2)
    pieces = ["".join(rng.choice("aabc") for _ in range(n)) for n in [*range(1, 60), *range(257, 400)]]
    for piece, ids in zip(pieces, encoder.encode_pieces([p.encode() for p in pieces]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == peer.encode_ordinary(piece)

"""Seeded hashing, the source of all randomness in the library.

``seeded_hash(purpose, k1, ..., kn)`` is the first 15 hex digits of the MD5 of
the text ``"<seed>:<purpose>:k1:...:kn"`` read as a non-negative 60-bit
integer. Unlike ``rand()``, it depends neither on partitioning nor on task
retries, so every random choice (tie-breaks, visiting order, speaker draws,
weighted picks) is repeatable and can be checked against an exact oracle.
``seeded_hashes`` gives the same values for arrays inside a task.
"""

from __future__ import annotations

from hashlib import md5
from math import sin

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Hash values lie in [0, 2**60): 15 hex digits.
HASH_BITS = 60

#: The longest text that MD5 takes in one block, and how many of them are digested together.
ONE_BLOCK, AT_ONCE = 55, 8192
MD5_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
MD5_ADDED = np.array([int(abs(sin(i + 1)) * 2**32) for i in range(64)], np.uint32)
MD5_TURNS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))


def _text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def seeded_hash(purpose: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """60-bit hash of ``seed:purpose:key1:...`` as a bigint column."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[_text(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_hashes(purpose: str, *keys: int | np.ndarray, seed: int = DEFAULT_SEED) -> np.ndarray:
    """The values of :func:`seeded_hash` for integer arrays of one length."""
    parts = [pc.cast(pa.array(key), pa.string()) if isinstance(key, np.ndarray) else str(key) for key in keys]
    texts = pc.binary_join_element_wise(f"{seed}:{purpose}", *parts, ":").cast(pa.binary())
    if not len(texts):
        return np.zeros(0, np.int64)
    if pc.max(pc.binary_length(texts)).as_py() <= ONE_BLOCK:
        starts = np.concatenate([md5_starts(texts[at:at + AT_ONCE]) for at in range(0, len(texts), AT_ONCE)])
    else:
        starts = np.frombuffer(b"".join([md5(text).digest() for text in texts.to_pylist()]), ">u8")[::2]
    return (starts >> (64 - HASH_BITS)).astype(np.int64)


def md5_starts(texts: pa.BinaryArray) -> np.ndarray:
    """The first eight bytes of the MD5 of texts of at most ``ONE_BLOCK`` bytes.

    Every operation of the digest is done for all texts together, which takes
    a fraction of the time of one call for each text.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    lengths = np.diff(offsets)
    padded = np.zeros((len(texts), 64), np.uint8)
    padded[np.arange(64) < lengths[:, None]] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    padded[np.arange(len(texts)), lengths] = 0x80
    words = np.ascontiguousarray(padded.view("<u4").T)
    words[14] = lengths * 8
    a, b, c, d = (np.full(len(texts), start, np.uint32) for start in MD5_START)
    for i in range(64):
        if i < 16:
            mixed, word = d ^ (b & (c ^ d)), i
        elif i < 32:
            mixed, word = c ^ (d & (b ^ c)), (5 * i + 1) % 16
        elif i < 48:
            mixed, word = b ^ c ^ d, (3 * i + 5) % 16
        else:
            mixed, word = c ^ (b | ~d), 7 * i % 16
        mixed += a
        mixed += words[word]
        mixed += MD5_ADDED[i]
        turn = MD5_TURNS[i // 16][i % 4]
        a, d, c, b = d, c, b, b + ((mixed << np.uint32(turn)) | (mixed >> np.uint32(32 - turn)))
    first, second = ((word + np.uint32(start)).byteswap().astype(np.uint64) for word, start in zip((a, b), MD5_START))
    return first << np.uint64(32) | second

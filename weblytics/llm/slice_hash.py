"""XXH64 of many slices of one buffer at once, as array operations.

Hashing millions of short word sequences one call at a time spends most of its
time on the calls. Here every step of the hash runs over all slices together.
"""

from __future__ import annotations

import numpy as np

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotl(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _mixed(lane: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _rotl(lane + word * _P2, 31) * _P1


def xxh64_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 (unsigned) of ``data[start:start + length]`` for every slice."""
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))  # the eight bytes from any place
    with np.errstate(over="ignore"):
        start = np.uint64(seed)
        at, left = starts.astype(np.int64), lengths.astype(np.int64)
        out = np.full(len(at), start + _P5, np.uint64)
        if len(long := np.flatnonzero(left >= 32)):
            out[long], at[long], left[long] = _stripes(words, at[long], left[long], start)
        out += lengths.astype(np.uint64)
        while len(now := np.flatnonzero(left >= 8)):
            out[now] = _rotl(out[now] ^ _mixed(np.uint64(0), words[at[now]]), 27) * _P1 + _P4
            at[now] += 8
            left[now] -= 8
        now = np.flatnonzero(left >= 4)
        out[now] = _rotl(out[now] ^ (words[at[now]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        at[now] += 4
        left[now] -= 4
        while len(now := np.flatnonzero(left > 0)):
            out[now] = _rotl(out[now] ^ padded[at[now]].astype(np.uint64) * _P5, 11) * _P1
            at[now] += 1
            left[now] -= 1
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
        return out ^ (out >> np.uint64(32))


def _stripes(words, at, left, seed):
    """The part of slices of 32 bytes and more that goes through four lanes."""
    lanes = [np.full(len(at), s, np.uint64) for s in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
    while len(now := np.flatnonzero(left >= 32)):
        for k, lane in enumerate(lanes):
            lane[now] = _mixed(lane[now], words[at[now] + 8 * k])
        at[now] += 32
        left[now] -= 32
    out = sum((_rotl(lane, by) for lane, by in zip(lanes, (1, 7, 12, 18), strict=True)), np.uint64(0))
    for lane in lanes:
        out = (out ^ _mixed(np.uint64(0), lane)) * _P1 + _P4
    return out, at, left

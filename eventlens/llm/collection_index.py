"""Burrows-Wheeler transform and common prefixes of many strings, built column by column in files.

Round k inserts the suffix of length k of every string, one symbol per string. Each round reads the
file of the previous round from start to end and writes a new one, so memory holds only one chunk of the
file and a few numbers per string.
"""

from __future__ import annotations

import tempfile
from typing import BinaryIO

import numpy as np

# A sorted suffix is one 64-bit record: its place in the joined strings (32 bits), the length of the prefix
# it shares with the suffix before it (16 bits) and the symbol in front of it (16 bits).
END = 0  # in front of a string's first byte; byte b is symbol b + 1
SYMBOLS = 257
LCP = np.uint64(0xFFFF << 16)
NONE = 0xFFFF


def _records(places: np.ndarray, lcp: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return (places.astype(np.uint64) << np.uint64(32)) | (lcp.astype(np.uint64) << np.uint64(16)) | symbols.astype(np.uint64)


def _read(file: BinaryIO, count: int) -> np.ndarray:
    return np.frombuffer(file.read(count * 8), np.uint64)


def _parts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and common prefixes of records."""
    halves = records.view(np.uint16)
    return halves[0::4], halves[1::4]


def _next_ranks(file: BinaryIO, size: int, fresh: np.ndarray, strings: int, chunk: int, kind: type) -> tuple[np.ndarray, ...]:
    """Where the suffixes one symbol longer than the fresh ones belong, from one pass over the file.

    Returns ranks and common prefixes of the new suffixes (by fresh entry), then ranks and common
    prefixes of the old suffixes that follow a new one.
    """
    counts = np.zeros(SYMBOLS, np.int64)
    low = np.full(SYMBOLS, NONE, np.int64)  # smallest common prefix since a symbol was last seen
    seen_fresh = np.zeros(SYMBOLS, bool)
    found = []
    file.seek(0)
    for base in range(0, size, chunk):
        symbols, lcp = _parts(_read(file, chunk))
        count = len(symbols)
        is_fresh = np.zeros(count, bool)
        is_fresh[fresh[np.searchsorted(fresh, base) : np.searchsorted(fresh, base + count)] - base] = True
        symbols = symbols.astype(kind)
        order = np.argsort(symbols, kind="stable")
        per = np.bincount(symbols, minlength=SYMBOLS)
        begins = np.cumsum(per) - per
        present = np.flatnonzero(per)
        first_at = begins[present]
        ordered_fresh = is_fresh[order]
        after = np.concatenate([[False], ordered_fresh[:-1]])
        after[first_at] = seen_fresh[present]
        wanted = np.flatnonzero(ordered_fresh | after)
        wanted = wanted[wanted >= per[END]]
        at = order[wanted]
        symbol = symbols[at].astype(np.int64)
        in_order = np.argsort(at)
        wanted, at, symbol = wanted[in_order], at[in_order], symbol[in_order]
        first = wanted == begins[symbol]
        rank = wanted - begins[symbol] + counts[symbol]
        begin = np.where(first, 0, order[wanted - 1] + 1)
        padded = np.append(lcp, np.uint16(NONE))
        least = np.minimum.reduceat(padded, np.column_stack([begin, at + 1]).ravel())[::2].astype(np.int64) if len(at) else at
        least = np.where(first, np.minimum(least, low[symbol]), least)
        least = np.where(rank == 0, -1, least)  # no earlier suffix starts with this symbol
        found.append((symbol, rank, least + 1, is_fresh[at]))
        last = order[begins[present] + per[present] - 1]
        seen_fresh[present] = is_fresh[last]
        if base + count < size:
            low = np.minimum(low, lcp.min())
            by_place = np.argsort(last)
            tails = np.minimum.reduceat(padded, last[by_place] + 1).astype(np.int64)
            low[present[by_place]] = np.minimum.accumulate(tails[::-1])[::-1]
        counts += per
    counts[END] = strings
    starts = np.cumsum(counts) - counts
    symbol, rank, lcp, new = (np.concatenate(x) for x in zip(*found, strict=True))
    ranks = starts[symbol] + rank
    return ranks[new], lcp[new], ranks[~new], lcp[~new]


def _insert(old: BinaryIO, new: BinaryIO, total: int, records: np.ndarray, ranks: np.ndarray, changed: np.ndarray, lcp: np.ndarray, chunk: int) -> None:
    """Copy the old file to the new one with the records inserted at their ranks and changed prefixes set."""
    old.seek(0)
    new.seek(0)
    for base in range(0, total, chunk):
        size = min(chunk, total - base)
        a, b = np.searchsorted(ranks, [base, base + size])
        kept = np.ones(size, bool)
        kept[ranks[a:b] - base] = False
        values = np.empty(size, np.uint64)
        values[ranks[a:b] - base] = records[a:b]
        values[kept] = _read(old, size - (b - a))
        c, d = np.searchsorted(changed, [base, base + size])
        at = changed[c:d] - base
        values[at] = (values[at] & ~LCP) | (lcp[c:d].astype(np.uint64) << np.uint64(16))
        new.write(values.data)


def smallest_sharing(strings: list[bytes], ranks: np.ndarray, length: int, chunk: int = 1 << 19) -> list[np.ndarray]:
    """For each string and start, the smallest rank among strings that hold the same `length` bytes.

    Strings must be shorter than 65,535 bytes and hold under 4 GB together. The result has one array per
    string, with an entry for each start of a full window.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    # A byte before each string keeps the places of their ends apart; it is never read as a symbol.
    text = np.frombuffer(b"".join(b"\0" + s for s in strings), np.uint8)
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes
    windows = np.maximum(0, sizes - length + 1)
    firsts = np.cumsum(windows) - windows
    smallest = np.repeat(ranks, windows)
    is_begin = np.zeros(len(text) + 1, bool)
    is_begin[begins] = True

    def symbols(places: np.ndarray) -> np.ndarray:
        return np.where(is_begin[places], END, text[places - 1].astype(np.int64) + 1)

    kind = np.uint16 if len(text) and text.max() == 255 else np.uint8  # one byte per symbol sorts faster
    with tempfile.TemporaryFile() as old, tempfile.TemporaryFile() as new:
        places, total = ends, len(strings)
        symbol = symbols(places) if total else places
        old.write(_records(places, np.zeros(total), symbol).data)
        fresh = np.flatnonzero(symbol != END)
        places = places[fresh]
        while len(fresh):
            found, lcp, changed, changed_lcp = _next_ranks(old, total, fresh, len(strings), chunk, kind)
            order = np.argsort(found)
            found, places = found[order], places[order] - 1
            symbol = symbols(places)
            total += len(found)
            order_changed = np.argsort(changed)
            _insert(old, new, total, _records(places, lcp[order], symbol), found, changed[order_changed], changed_lcp[order_changed], chunk)
            old, new = new, old
            more = symbol != END
            fresh, places = found[more], places[more]
        old.seek(0)
        held_at, held_rank = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for base in range(0, total, chunk):
            records = _read(old, chunk)
            place = (records >> np.uint64(32)).astype(np.int64)
            owner = np.searchsorted(ends, place)
            start = place - begins[owner]
            full = sizes[owner] - start >= length
            at, rank = np.where(full, firsts[owner] + start, -1), ranks[owner]
            at, rank = np.concatenate([held_at, at]), np.concatenate([held_rank, rank])
            joined = np.concatenate([np.arange(len(held_at)) > 0, _parts(records)[1] >= length])
            joined[0] = False
            groups = np.flatnonzero(~joined)
            least = np.repeat(np.minimum.reduceat(rank, groups), np.diff(np.append(groups, len(rank))))
            smallest[at[at >= 0]] = least[at >= 0]
            held_at, held_rank = at[groups[-1] :], least[groups[-1] :]  # a group may go on in the next chunk
    return np.split(smallest, firsts[1:]) if len(strings) else []

"""An adaptive context-mixing range coder for token ids.

Ids are coded in groups, each with a checksum and with models that start empty, so
each can be decoded alone.  Two predictors name the id that followed the last two
ids, or the last one, when they were seen before.  How often each was right of late
and how often such a pair of predictors hit so far gives their shares of the range;
an adaptive order-0 distribution over ids, learned from what neither named, has the rest.

A group is cut into up to thousands of lanes that advance together, one id each at
a time, and share the models, so that numpy does the work for all lanes at once and
every lane profits from what the others have seen.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
#: Ids of a lane at least, if there are so many.
LANE_IDS = 256
#: Steps between two updates of the shares and the order-0 distribution, at most.
ROUND = 16
#: The range is shared out in ONE parts; the order-0 distribution in WHOLE, of which each id has one at least.
ONE_BITS, WHOLE_BITS = 28, 20
ONE, WHOLE = 1 << ONE_BITS, 1 << WHOLE_BITS
#: Bits that leave or enter a lane's range at once.  A range has up to twice as many.
WORD = 31
HEAD = struct.Struct("<IIIIII")
#: Times in a row that a predictor was right, after it was right that often before or (last) wrong.
RIGHT = np.array([1, 2, 3, 4, 5, 6, 7, 7, 1], np.int32)


class Models:
    """What all lanes of a group share, updated in step by encoder and decoder.

    Predictors keep an id * 8 + the times it was right in a row, up to 7.
    """

    def __init__(self, n: int, limit: int):
        self.mask = (1 << min(20, max(10, n.bit_length()))) - 1
        self.after_two, self.after_one = np.zeros(self.mask + 1, np.int32), np.zeros(limit, np.int32)
        self.hits = np.zeros((128, 3), np.int64)  # by neither, by the last id, by the last two
        self.counts = np.zeros(limit, np.int64)
        self.refresh()

    def places(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where the predictor for two ids keeps what followed them."""
        return (last * 40503 + before * 2654435761 >> 4) & self.mask

    def refresh(self) -> None:
        """Share out the range anew, from all hits and ids counted so far."""
        share, tries = ONE - (ONE >> 7), 2 * self.hits.sum(1) + 3
        self.two = share * (2 * self.hits[:, 2] + 1) // tries
        self.named = share * (2 * (self.hits[:, 2] + self.hits[:, 1]) + 2) // tries
        widths = 1 + self.counts * (WHOLE - len(self.counts)) // max(1, self.counts.sum())
        self.tops = np.concatenate([[0], np.cumsum(widths)])

    def learn(self, pairs: np.ndarray, hit: np.ndarray, missed: np.ndarray) -> None:
        """Count a round's hits by pair of predictors, and the ids that neither named."""
        self.hits += np.bincount(pairs.ravel() * 3 + hit.ravel(), minlength=self.hits.size).reshape(-1, 3)
        self.counts += np.bincount(missed, minlength=len(self.counts))
        self.refresh()


def pairs_of(two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """A number for how sure both predictors are and whether they agree."""
    return ((two & 7) << 3 | one & 7) + ((two ^ one) < 8) * 64


def remember(seen: np.ndarray, at: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
    """Tell a predictor the ids (times 8) that came where it had ``found``; of equal places the last counts."""
    seen[at] = ids + RIGHT[np.minimum((found - ids).view(np.uint32), 8)]


def rounds(steps: int) -> list[tuple[int, int]]:
    """First and last step of each round; the first rounds are short, as the models know little."""
    ends = [e for e in (1, 2, 4, 8) if e < steps] + [*range(ROUND, steps, ROUND), steps]
    return list(zip([0, *ends], ends))


def encode_group(ids: np.ndarray) -> bytes:
    """Code up to some millions of ids (each below 2**17) as one group."""
    n, limit = len(ids), int(ids.max(initial=0)) + 1
    lanes = max(1, min(LANES, n // LANE_IDS))
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, np.int32)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    models = Models(n, limit)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, 1 << 2 * WORD, np.int64)
    out_lane, out_word = [], []
    last = before = np.zeros(lanes, np.int64)
    for a, b in rounds(steps) if n else ():
        now = table[a:b]
        earlier = np.concatenate([[before, last], now])
        at_one, at_two = earlier[1:-1], models.places(earlier[1:-1], earlier[:-2])
        before, last = earlier[-2:]
        shifted, two, one = now << 3, np.empty_like(now), np.empty_like(now)
        for t in range(b - a):
            two[t], one[t] = models.after_two[at_two[t]], models.after_one[at_one[t]]
            remember(models.after_two, at_two[t], two[t], shifted[t])
            remember(models.after_one, at_one[t], one[t], shifted[t])
        pairs = pairs_of(two, one)
        by_two = two >> 3 == now
        hit = np.where(by_two, 2, one >> 3 == now)
        start = np.where(by_two, 0, models.two[pairs])
        width = np.where(by_two, models.two[pairs], models.named[pairs]) - start
        missed = hit == 0
        named, value = models.named[pairs[missed]], now[missed]
        first = models.tops[value] * (ONE - named) >> WHOLE_BITS
        start[missed] = named + first
        width[missed] = (models.tops[value + 1] * (ONE - named) >> WHOLE_BITS) - first
        for t in range(b - a):
            part = span >> ONE_BITS
            low += part * start[t]
            span = part * width[t]
            narrow = np.flatnonzero(span < 1 << WORD)
            ready = low[narrow]
            out_lane.append(narrow)
            out_word.append(ready >> WORD)
            low[narrow] = (ready & (1 << WORD) - 1) << WORD
            span[narrow] <<= WORD
        models.learn(pairs, hit, value)

    times = sum(map(len, out_lane))
    lane = np.concatenate([*out_lane, np.arange(lanes), np.arange(lanes)]).astype(np.int16)
    order = np.argsort(lane, kind="stable")
    words = np.concatenate([*out_word, low >> WORD, low & (1 << WORD) - 1])[order]
    while len(over := np.flatnonzero(words >> WORD)):  # carry into the word before
        words[over] -= 1 << WORD
        words[over - 1] += 1
    # A decoder starts with two words of each lane and takes the next when one has left the range.
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    firsts = np.searchsorted(lane[order], np.arange(lanes))
    data = words[np.concatenate([firsts, firsts + 1, place[:times] + 2])].astype("<u4").tobytes()
    return HEAD.pack(n, lanes, steps, limit, len(data), zlib.crc32(data)) + data


def decode_group(data: bytes) -> np.ndarray:
    """The ids of a group; raises ValueError if its checksum is wrong."""
    n, lanes, steps, limit, size, checksum = HEAD.unpack_from(data)
    data = memoryview(data)[HEAD.size : HEAD.size + size]
    if zlib.crc32(data) != checksum:
        raise ValueError("a group of token ids is damaged")
    words = np.frombuffer(data, "<u4")
    models = Models(n, limit)
    # How far the coded number lies above the range's lower end.
    above = words[:lanes].astype(np.int64) << WORD | words[lanes : 2 * lanes]
    span, taken = np.full(lanes, 1 << 2 * WORD, np.int64), 2 * lanes
    table = np.empty((steps, lanes), np.int32)
    last = before = np.zeros(lanes, np.int64)
    for a, b in rounds(steps) if n else ():
        all_pairs, hit, values = np.empty((b - a, lanes), np.int64), np.empty((b - a, lanes), np.int64), []
        for t in range(b - a):
            at_two = models.places(last, before)
            two, one = models.after_two[at_two], models.after_one[last]
            all_pairs[t] = pairs = pairs_of(two, one)
            part = span >> ONE_BITS
            end_two, end_named = part * models.two[pairs], part * models.named[pairs]
            by_two = above < end_two
            now = np.where(by_two, two, one) >> 3
            start = np.where(by_two, 0, end_two)
            span = np.where(by_two, end_two, end_named) - start
            missed = np.flatnonzero(above >= end_named)
            named, each = models.named[pairs[missed]], part[missed]
            rest = ONE - named
            inside = above[missed] // each - named
            value = np.searchsorted(models.tops, ((inside + 1 << WHOLE_BITS) - 1) // rest, "right") - 1
            first = models.tops[value] * rest >> WHOLE_BITS
            now[missed] = value
            start[missed] = each * (named + first)
            span[missed] = each * ((models.tops[value + 1] * rest >> WHOLE_BITS) - first)
            above -= start
            narrow = np.flatnonzero(span < 1 << WORD)
            above[narrow] = above[narrow] << WORD | words[taken : taken + len(narrow)]
            span[narrow] <<= WORD
            taken += len(narrow)
            hit[t] = 1 + by_two
            hit[t, missed] = 0
            values.append(value)
            remember(models.after_two, at_two, two, now << 3)
            remember(models.after_one, last, one, now << 3)
            table[a + t] = now
            before, last = last, now.astype(np.int64)
        models.learn(all_pairs, hit, np.concatenate(values))
    return table.T.reshape(-1)[:n].astype("<u4")

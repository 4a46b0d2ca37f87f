"""Suffix sorting by induction, with queues and arrays on disk.

A suffix is of type S if it is smaller than the next one, else L. The order of the few S suffixes
that follow an L suffix (the stars) fixes the order of all: each sorted suffix tells where the one
before it belongs. The stars' own order comes from the same induction: it sorts the strings between
two stars, their ranks form a shorter text, and that text's suffixes are sorted in the same way, until
it is so short that it is sorted in memory.

Suffixes wait in a priority queue for their turn. It holds one interval of letters in memory and the
later ones in temporary files, and whole arrays of suffixes leave it and enter it at once. An entry
carries the length of the prefix that a suffix has in common with the one before it.
"""

from __future__ import annotations

from tempfile import SpooledTemporaryFile, TemporaryFile

import numpy as np

#: Intervals of a queue at most, the suffixes for which it gets another, and bytes of one that stay in memory.
INTERVALS, INTERVAL, KEPT = 64, 1 << 16, 1 << 20
#: Suffixes that leave a queue at once, at least and at most, if so many are there.
LEAST, MOST = 256, 1 << 18
#: Longest text of ranks whose suffixes are sorted in memory.
IN_MEMORY = 1 << 21
#: Entries of a queue hold a common length below ``1 << COMMON`` beside the place of the suffix.
COMMON = 8


def disk_array(size: int, kind: type) -> np.ndarray:
    """An array in a temporary file that is gone as soon as nothing uses it."""
    if size == 0:
        return np.empty(0, kind)
    with TemporaryFile() as file:
        return np.asarray(np.memmap(file, kind, "w+", shape=size))


class InductionQueue:
    """Entries by key, equal keys first in, first out. Keys never fall below those taken already."""

    def __init__(self, bounds: np.ndarray):
        """``bounds``: the first key of every interval but the first."""
        self.bounds, self.at = bounds, -1
        self.later = [SpooledTemporaryFile(KEPT) for _ in range(len(bounds) + 1)]

    def next_interval(self, keys_of) -> bool:
        """Go on to the next interval; ``keys_of`` gives the keys of entries. False after the last."""
        self.at += 1
        if self.at == len(self.later):
            return False
        with self.later[self.at] as file:
            file.seek(0)
            entries = np.frombuffer(file.read(), np.int64)
        keys = keys_of(entries)
        order = np.argsort(keys, kind="stable")
        self.entries, self.keys = entries[order], keys[order]
        self.new, self.new_keys = entries[:0], keys[:0]
        self.end = self.bounds[self.at] if self.at < len(self.bounds) else np.iinfo(np.int64).max
        return True

    def add(self, entries: np.ndarray, keys: np.ndarray) -> None:
        places = self.bounds.searchsorted(keys, side="right").astype(np.uint8)
        order = places.argsort(kind="stable")
        entries, ends = entries[order], np.cumsum(np.bincount(places, minlength=len(self.later))).tolist()
        if now := ends[self.at]:
            found, found_keys = np.concatenate([self.new, entries[:now]]), np.concatenate([self.new_keys, keys[order[:now]]])
            sort = found_keys.argsort(kind="stable")
            self.new, self.new_keys = found[sort], found_keys[sort]
        for place in range(self.at + 1, len(self.later)):
            if ends[place - 1] < ends[place]:
                self.later[place].write(entries[ends[place - 1]:ends[place]].tobytes())


def range_minima(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Least of ``values[start:stop]`` for every pair, none of them empty."""
    sizes = stops - starts
    power = np.frexp(sizes)[1] - 1
    out, table = np.empty(len(starts), values.dtype), values
    for level in range(int(power.max(initial=-1)) + 1):
        some = np.flatnonzero(power == level)
        out[some] = np.minimum(table[starts[some]], table[stops[some] - (1 << level)])
        if len(table) > 1 << level:
            table = np.minimum(table[:-(1 << level)], table[1 << level:])
    return out


class CommonPrefixes:
    """Lengths that neighbours have in common, up to ``most``, handed on from the suffixes after them."""

    def __init__(self, text: bytes, most: int):
        self.most, self.size = most, len(text)
        padded = text + bytes(most + 8)
        self.words = np.ndarray(len(text) + most + 1, "<u8", padded, strides=(1,))

    def compare(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common length of the suffixes at two places each."""
        found, active = np.zeros(len(one), np.uint8), np.arange(len(one))
        for at in range(0, self.most, 8):
            differ = self.words[one[active] + at] ^ self.words[other[active] + at]
            low = (differ & -differ.astype(np.int64).view(np.uint64)).astype(np.float64)
            found[active] = np.where(differ == 0, at + 8, at + (np.frexp(low)[1] - 1) // 8)
            active = active[differ == 0]
        ends = self.size - np.maximum(one, other)
        return np.minimum(np.minimum(found, self.most), ends).astype(np.uint8)

    def start(self) -> None:
        """Before a scan: no letter has a suffix yet."""
        self.least, self.seen = np.full(257, 255, np.uint8), np.zeros(257, bool)

    def hand_on(self, scanned: np.ndarray, sources: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Common length of each new suffix with the one before it that has the same first letter.

        ``scanned``: of every suffix of a scan that with the one scanned before it; the new suffixes
        have a letter of ``letters`` before the one at ``sources``. Two of them have one letter more in
        common than the least that was scanned between their sources.
        """
        order = np.argsort(letters, kind="stable")
        sources, letters = sources[order], letters[order]
        first = np.diff(letters, prepend=-1) != 0
        before = np.where(first, -1, np.roll(sources, 1))
        least = range_minima(scanned, before + 1, sources + 1)
        opening = letters[first]
        least[first] = np.minimum(least[first], self.least[opening])
        common = np.minimum(least.astype(np.int64) + 1, self.most)
        common[first] *= self.seen[opening]
        self.least = np.minimum(self.least, scanned.min(initial=255))
        last = sources[np.append(first[1:], True)] if len(sources) else sources
        tails = np.append(np.minimum.accumulate(scanned[::-1])[::-1], 255)
        self.least[opening], self.seen[opening] = tails[last + 1], True
        out = np.empty(len(order), np.int64)
        out[order] = common
        return out


def induce(codes: np.ndarray, seeds: np.ndarray, wanted: np.ndarray, prefixes: CommonPrefixes | None = None,
           common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``wanted`` suffixes, given the order of the ``seeds``.

    Returns their places and what each has in common with the one before it. Suffixes with the same
    first letter come before the seeds with that letter. ``common`` is what every seed has in common
    with the seed before it.
    """
    total = int(np.count_nonzero(wanted))
    out, shared = disk_array(total, np.int64), disk_array(total, np.uint8)
    sample = np.sort(codes[::max(1, len(codes) >> 14)].astype(np.int64))
    intervals = min(INTERVALS, 1 + total // INTERVAL)
    queue = InductionQueue(np.unique(2 * sample[np.arange(1, intervals) * len(sample) // intervals]))
    keys_of = lambda entries: 2 * codes[entries >> COMMON].astype(np.int64)
    if prefixes:
        prefixes.start()
    done, seed, step, last = 0, 0, LEAST, (-1, -1)
    while queue.next_interval(keys_of):
        at = 0
        while True:
            front, front_keys = queue.entries[at:at + step], queue.keys[at:at + step]
            some = seeds[seed:seed + step]
            seed_keys = 2 * codes[some].astype(np.int64) + 1
            inside = seed_keys.searchsorted(queue.end)
            limit = queue.end
            if at + step < len(queue.entries):
                limit = front_keys[-1]
            if inside == step and seed_keys[-1] < limit:
                limit = seed_keys[-1]
            # What entered last waits for all that has the same key.
            new, of_front = queue.new_keys.searchsorted(limit), front_keys.searchsorted(limit, "right")
            of_seeds = min(inside, seed_keys.searchsorted(limit, "right"))
            keys = np.concatenate([front_keys[:of_front], queue.new_keys[:new], seed_keys[:of_seeds]])
            if not len(keys):
                break
            entries = np.concatenate([front[:of_front], queue.new[:new], some[:of_seeds] << COMMON])
            if common is not None:
                entries[of_front + new:] |= common[seed:seed + of_seeds]
            order = keys.argsort(kind="stable")
            keys, entries = keys[order], entries[order]
            before = (entries >> COMMON) - 1
            leads = (before >= 0) & wanted[before]
            target = np.where(leads, 2 * codes[before].astype(np.int64), np.iinfo(np.int64).max)
            # A suffix that one of these leads to may belong among them: stop there.
            late = np.minimum.accumulate(target)[:-1] < keys[1:]
            taken = int(late.argmax()) + 1 if late.any() else len(keys)
            order, keys, entries, before, leads, target = (x[:taken] for x in (order, keys, entries, before, leads, target))
            own, place, added = order < of_front + new, entries >> COMMON, leads.nonzero()[0]
            sorted_now, of_queue = int(np.count_nonzero(own)), int(np.count_nonzero(order < of_front))
            moved = before[added] << COMMON
            if prefixes:
                scanned = (entries & 255).astype(np.uint8)
                # The first seed of a letter follows the last wanted suffix with that letter.
                earlier, earlier_keys = np.append(last[0], place[:-1]), np.append(last[1], keys[:-1])
                seams = np.flatnonzero(~own & (earlier_keys == keys - 1))
                scanned[seams] = prefixes.compare(earlier[seams], place[seams])
                moved |= prefixes.hand_on(scanned, added, target[added] >> 1)
                shared[done:done + sorted_now] = scanned[own]
                last = place[-1], keys[-1]
            out[done:done + sorted_now] = place[own]
            done, at, seed = done + sorted_now, at + of_queue, seed + taken - sorted_now
            queue.new, queue.new_keys = queue.new[sorted_now - of_queue:], queue.new_keys[sorted_now - of_queue:]
            queue.add(moved, target[added])
            step = min(MOST, max(LEAST, 4 * taken))
    return out, shared


def smaller_than_next(codes: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S. The last code is the text's only least one, and of type S."""
    rises = np.append(codes[:-1] < codes[1:], True)
    # Equal letters have the type of the next place where the letter changes.
    changes = np.append(np.flatnonzero(codes[:-1] != codes[1:]), len(codes) - 1)
    return np.repeat(rises[changes], np.diff(changes, prepend=-1))


def same_strings(codes: np.ndarray, one: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether ``codes`` has the same ``sizes[i]`` letters at ``one[i]`` and ``other[i]``."""
    same, active, at = np.ones(len(one), bool), np.arange(len(one)), 0
    while len(active):
        equal = codes[one[active] + at] == codes[other[active] + at]
        same[active[~equal]] = False
        at += 1
        active = active[equal & (sizes[active] > at)]
    return same


def order_in_memory(ranks: np.ndarray) -> np.ndarray:
    """The places of all suffixes of a short text in order: those that agree in some letters are told
    apart by the order of what follows these, twice as many letters in each turn."""
    order = np.argsort(ranks, kind="stable")
    head = np.flatnonzero(np.diff(ranks[order], prepend=-1))
    group, place = np.repeat(head, np.diff(np.append(head, len(order)))), np.empty(len(order), np.int64)
    place[order] = group
    open_places, letters = np.arange(len(order)), 1
    while True:
        shared = np.append(group[1:] == group[:-1], False)
        shared[1:] |= shared[:-1]
        open_places, group = open_places[shared], group[shared]
        if not len(open_places):
            return order
        suffixes = order[open_places]
        keys = group * len(order) + place[suffixes + letters]
        sort = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[sort], keys[sort]
        head = np.flatnonzero(np.diff(keys, prepend=-1))
        group = np.repeat(open_places[head], np.diff(np.append(head, len(keys))))
        order[open_places], place[suffixes] = suffixes, group
        letters *= 2


def sorted_stars(codes: np.ndarray, small: np.ndarray) -> np.ndarray:
    """The stars in order of their suffixes, the end of the text first."""
    stars = np.flatnonzero(small & np.insert(~small[:-1], 0, False))
    if len(stars) < 2:
        return stars
    seeds = stars[np.argsort(codes[stars], kind="stable")]
    large, _ = induce(codes, seeds, ~small)
    inner = small.copy()
    inner[-1] = False
    by_string, _ = induce(codes.max() - codes, large[::-1], inner)
    is_star = np.zeros(len(codes), bool)
    is_star[stars] = True
    by_string = np.append(stars[-1], by_string[::-1][is_star[by_string[::-1]]])
    sizes = np.zeros(len(codes), np.int64)
    sizes[stars[:-1]] = np.diff(stars) + 1
    before, after = by_string[1:-1], by_string[2:]
    differ = sizes[before] != sizes[after]
    alike = np.flatnonzero(~differ)
    differ[alike] = ~same_strings(codes, before[alike], after[alike], sizes[after[alike]])
    names = np.concatenate([[0, 1], 1 + np.cumsum(differ)])
    if names[-1] == len(stars) - 1:
        return by_string
    place = np.empty(len(codes), np.int64)
    place[by_string] = names
    ranks = place[stars]
    return stars[order_in_memory(ranks) if len(ranks) <= IN_MEMORY else suffix_order(ranks)[0]]


def suffix_order(codes: np.ndarray, prefixes: CommonPrefixes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order, and what each has in common with the one before it.

    The last of ``codes`` must be less than all others. Common lengths are 0 without ``prefixes``.
    """
    small = smaller_than_next(codes)
    stars = sorted_stars(codes, small)
    none = np.zeros(len(stars), np.uint8)
    common = np.append(none[:1], prefixes.compare(stars[:-1], stars[1:])) if prefixes else None
    large, large_common = induce(codes, stars, ~small, prefixes, common)
    inner = small.copy()
    inner[-1] = False
    # Downwards each suffix has in common with the one before it what that has upwards.
    down = np.append(none[:1], large_common[:0:-1]) if prefixes else None
    rest, rest_common = induce(codes.max() - codes, large[::-1], inner, prefixes, down)
    places = np.concatenate([large, [len(codes) - 1], rest[::-1]])
    order = np.argsort(2 * codes[places].astype(np.int64) + small[places], kind="stable")
    places = places[order]
    if prefixes is None:
        return places, np.empty(0, np.uint8)
    shared = np.concatenate([large_common, [0], np.append(0, rest_common[:0:-1])]).astype(np.uint8)[order]
    letters, types = codes[places], small[places]
    seams = 1 + np.flatnonzero((letters[1:] == letters[:-1]) & (types[1:] != types[:-1]))
    shared[1:][letters[1:] != letters[:-1]] = 0
    shared[seams] = prefixes.compare(places[seams - 1], places[seams])
    return places, shared


def sort_text(text: bytes, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's suffixes in order, and how many bytes, up to ``most``, each has in common
    with the one before it. The empty suffix at the end of the text comes first."""
    codes = np.append(np.frombuffer(text, np.uint8).astype(np.int16) + 1, np.int16(0))
    return suffix_order(codes, CommonPrefixes(text, most))

"""Benchmark items that occur in documents, exactly or with a few edits.

An item may differ from its copy in a document by a limited number of edits.
Cut into one piece more than that, at least one piece must occur unchanged (the
pigeonhole principle).  All pieces of many items are searched at once with an
Aho-Corasick automaton.  Going round the pieces from one to the next, one of the
unchanged pieces is also followed by a piece with at most one edit, so half of
that piece is unchanged too; hits without such a half are chance and dropped.
The text around the other hits is compared with the whole item by Myers'
bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items that one automaton holds; larger benchmarks are searched in several passes.
ITEMS_PER_PASS = 20_000


def normalised(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length, each with its place in the item."""
    bounds = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between the item and any part of the text, and where the first such part ends."""
    masks: dict[str, int] = defaultdict(int)
    for i, character in enumerate(item):
        masks[character] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best, best_end = distance, 0
    for end, character in enumerate(text, 1):
        equal = masks.get(character, 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        distance += bool(up & last) - bool(down & last)
        # A match may begin anywhere, so the row above the item stays zero.
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if distance < best:
            best, best_end = distance, end
    return best, best_end


def next_halves(item: str, errors: int) -> list[list[tuple[str, int, int]]]:
    """For each piece the halves of the next one, and where each may begin and end, counted from the item's begin.

    The first piece follows the last one.
    """
    parts = pieces(item, errors)
    halves = []
    for number in range(1, len(parts) + 1):
        # Right behind a piece, one edit moves the text by one; from one end of the item to the other all edits may.
        place, piece = parts[number % len(parts)]
        slack, middle = 1 if number < len(parts) else errors, len(piece) // 2
        cut = ((piece[:middle], place), (piece[middle:], place + middle))
        halves.append([(half, at - slack, at + len(half) + slack) for half, at in cut])
    return halves


def within_word(text: str, at: int) -> bool:
    """Whether a word goes on across this place; scripts from U+2E80 on set no spaces between words."""
    return 0 < at < len(text) and all(c.isalnum() and c < "\u2e80" for c in text[at - 1 : at + 1])


class ItemSearch:
    """Finds items in normalised texts with at most ``error_rate`` edits per character of the item.

    Items of fewer than ``shortest`` characters are found as exact copies that
    begin and end at word borders.
    """

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float, shortest: int):
        self.shortest = shortest
        self.items = [(name, item, int(len(item) * error_rate) if len(item) >= shortest else 0) for name, item in items]
        places: dict[str, list[tuple[int, int, list[tuple[str, int, int]]]]] = defaultdict(list)
        for number, (_, item, errors) in enumerate(self.items):
            for (place, piece), halves in zip(pieces(item, errors), next_halves(item, errors), strict=True):
                places[piece].append((number, place, halves))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item, distance, start and end of the first closest match of each item that the text holds."""
        windows: dict[int, dict[int, int]] = defaultdict(dict)
        exact: dict[int, tuple[int, int]] = {}
        for end, (length, found) in self.automaton.iter(text):
            for number, place, halves in found:
                _, _, errors = self.items[number]
                begin = end + 1 - length - place
                if not errors:
                    if length >= self.shortest or not (within_word(text, begin) or within_word(text, end + 1)):
                        exact.setdefault(number, (begin, end + 1))
                elif any(text.find(half, max(0, begin + low), max(0, begin + high)) >= 0 for half, low, high in halves):
                    # Hits of one copy lie on nearly the same diagonal.
                    windows[number].setdefault(begin // (errors + 1), begin)
        matches = [(self.items[number][0], 0, *span) for number, span in exact.items()]
        for number, begins in windows.items():
            name, item, errors = self.items[number]
            best = (errors + 1, 0, 0)
            for begin in begins.values():
                first = max(0, begin - 2 * errors - 1)
                window = text[first : begin + len(item) + 2 * errors + 1]
                distance, end = best_match(item, window)
                if distance < best[0]:
                    _, back = best_match(item[::-1], window[:end][::-1])
                    best = (distance, first + end - back, first + end)
            if best[0] <= errors:
                matches.append((name, *best))
        return matches


@lru_cache(maxsize=2)
def item_search(items: tuple[tuple[int, str], ...], error_rate: float, shortest: int) -> ItemSearch:
    return ItemSearch(items, error_rate, shortest)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, shortest: int = 40
) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``benchmark`` has ``item_id`` and ``text``.  Case and white space don't
    count.  An item is found if at most ``error_rate`` times its length edits
    turn it into a part of the document.  With a few edits, chance alone would
    find items of fewer than ``shortest`` characters, so these count only as
    exact copies between word borders.  Empty and null items are left out.
    Returns ``doc_id``, ``item_id``, ``distance``, ``passage`` (the
    closest part, normalised) and its ``start`` and ``end`` in the normalised
    text.  Empty texts and null hold no items.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, item_id long, distance int, start int, end int, passage string"
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    found = None
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        known = tuple(sorted((r[0], text) for r in rows if (text := normalised(r[1]))))

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            search = item_search(known, error_rate, shortest) if known else None
            for batch in batches if search else ():
                places, matches = [], []
                for row, raw in enumerate(batch["text"]):
                    text = normalised(raw.as_py() or "")
                    for match in search.find(text):
                        places.append(row)
                        matches.append((*match, text[match[2] : match[3]]))
                columns = zip(*matches, strict=True) if matches else [()] * 5
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(places, pa.int64())), *map(pa.array, columns, kinds)],
                    ["doc_id", "item_id", "distance", "start", "end", "passage"],
                )

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found

"""Packing of many items of few different lengths: which combinations of lengths to use, and how often.

The plan depends only on how many items there are of each length, never on the items, so it
is made in one place for any number of them. A configuration is a multiset of lengths that
fits one container. The linear program over all configurations asks for the fewest containers
that cover every length. Multiplicative weights solve it: each round, a knapsack finds the
highest price that a container can hold, a batch of configurations near that price shares
the round's containers, and lengths that are still short get dearer. Whole numbers of
containers come from rounding each share; best fit packs what that leaves over.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Rounds of multiplicative weights, and lengths drawn in each, from which as many configurations are made as they fill.
ROUNDS, DRAWN = 24, 1 << 15
#: How strongly weights follow the shortage of their length, and prices the weights.
RATE, PRICE_POWER = 0.5, 0.01
#: Share of the highest price that one drawn length may cost, by its size, and that a whole configuration may miss.
NEAR_BEST, MISSED = 0.3, 0.005
#: Parts of the program's solution that are tried before best fit.
SCALES = (1.0, 0.8, 0.5)


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every capacity up to ``capacity``: the highest total price of lengths that fit, and the place of one of them (-1: none)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    for room in range(int(lengths[0]), capacity + 1):
        totals = best[room - lengths[:fitting[room]]]
        totals += prices[:fitting[room]]
        choice[room] = top = int(totals.argmax())
        best[room] = totals[top]
    return best, choice


def draw_configurations(lengths: np.ndarray, prices: np.ndarray, wanted: np.ndarray, capacity: int,
                        batch: int, random: np.random.Generator) -> np.ndarray:
    """Up to ``batch`` configurations near the highest price, one per row, as places in ``lengths`` followed by -1.

    Each is filled with lengths drawn in proportion to ``wanted``. A draw that would cost more
    than its share of NEAR_BEST gives way to the knapsack's own choice. If every
    configuration misses too much of the price, only the best of them are returned.
    """
    best, choice = knapsack(lengths, prices, capacity)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    chances = np.concatenate([[0.0], np.cumsum(wanted)])
    room, columns = np.full(batch, capacity), []
    while (choice[room] >= 0).any():
        drawn = np.searchsorted(chances, random.random(batch) * chances[fitting[room]], side="right") - 1
        drawn = np.clip(drawn, 0, np.maximum(fitting[room] - 1, 0))
        loss = best[room] - prices[drawn] - best[np.maximum(room - lengths[drawn], 0)]
        taken = np.where(loss <= NEAR_BEST * best[capacity] * lengths[drawn] / capacity, drawn, choice[room])
        columns.append(np.where(choice[room] >= 0, taken, -1))
        room = room - np.where(columns[-1] >= 0, lengths[columns[-1]], 0)
    found = np.column_stack([*columns, np.full(batch, -1)])
    price = np.where(found >= 0, prices[found], 0).sum(axis=1)
    return found[price >= min((1 - MISSED) * best[capacity], price.max())]


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Iterator[tuple[float, list[int]]]:
    """(times, places in ``lengths``) of configurations that nearly cover ``counts``; times are seldom whole."""
    random, containers = np.random.default_rng(0), float(lengths @ counts) / capacity
    batch = int(np.ceil(min(containers, DRAWN * containers / counts.sum())))
    weights, covered = np.ones(len(lengths)), np.zeros(len(lengths))
    for done in range(1, ROUNDS + 1):
        found = draw_configurations(lengths, lengths / capacity * weights ** PRICE_POWER, counts * weights, capacity, batch, random)
        times = containers / ROUNDS / len(found)
        covered += times * np.bincount(found[found >= 0], minlength=len(lengths))
        weights *= np.exp(RATE * np.clip(1 - covered * ROUNDS / (counts * done), -1, 1))
        yield from ((times, row[:row.index(-1)]) for row in found.tolist())


def whole_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(times, lengths in one container) of every configuration used; together they hold each item exactly once.

    Rounding costs most where items are few. The program's solution is therefore also tried
    scaled down, with more left to best fit, and the plan of fewest containers is returned.
    """
    if not len(lengths):
        return []
    found = list(fractional_plan(lengths, counts, capacity))
    plans = (rounded_plan(lengths, counts, capacity, found, scale) for scale in SCALES)
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def rounded_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int, found: list[tuple[float, list[int]]],
                 scale: float) -> list[tuple[int, list[int]]]:
    """Uses the configurations ``found`` a whole number of times, near ``scale`` times their share, and best fit for the rest."""
    stock, sizes, plan = counts.tolist(), lengths.tolist(), []

    def use(places: list[int], times: int) -> None:
        held = Counter(places)
        times = min(times, *(stock[p] // n for p, n in held.items()))
        if times:
            for p, n in held.items():
                stock[p] -= times * n
            plan.append((times, [sizes[p] for p in places]))

    due = 0.0
    for times, places in found:
        due += times * scale
        if due >= 1:
            use(places, int(due))
            due %= 1

    left = [p for p, n in enumerate(stock) if n]
    while left:
        places, room, limit = [], capacity, len(left)
        while limit := bisect_right(left, room, hi=limit, key=sizes.__getitem__):
            place = left[limit - 1]
            fits = min(stock[place], room // sizes[place])
            places += [place] * fits
            room -= fits * sizes[place]
            limit -= 1
        use(places, stock[places[0]])
        left = [p for p in left if stock[p]] if any(not stock[p] for p in places) else left
    return plan


@dataclass
class Placement:
    """Where the items of each length go. Slots are sorted by length, then by the first item they take."""

    keys: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[int, list[int]]]) -> Placement:
        """Number the containers of a plan and deal its places to the items of each length in turn."""
        slots, taken, sequence = [], {}, 0
        for times, held in plan:
            offset = 0
            for length, count in Counter(held).items():
                slots.append((length << 44 | taken.get(length, 0), sequence, count, offset))
                taken[length] = taken.get(length, 0) + times * count
                offset += count * length
            sequence += times
        return cls(*np.array(sorted(slots), dtype=np.int64).reshape(-1, 4).T.copy())

    def find(self, length: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Container and offset of the items numbered ``item``, from 0 within their length."""
        slot = np.searchsorted(self.keys, length << 44 | item, side="right") - 1
        step, place = np.divmod(item - (self.keys[slot] & (1 << 44) - 1), self.per_sequence[slot])
        return self.first_sequence[slot] + step, self.offset[slot] + place * length

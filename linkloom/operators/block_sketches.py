"""Build each page's HyperLogLog sketch of the pages that can reach it, expanding by one hop per pass.

Only deltas are sent. A page d hops downstream of a hub contains everything the hub contained d passes
earlier (cf. Akiba et al. 2013), so that hub sketch is a lower bound, or floor, on its own. Every block has the hub's
past sketches and neither stores nor sends values at or below a floor. The resulting sketches do not depend on
the choice of hub; pages unreachable from it have no floor and receive every register that has just increased.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.block_lists import MIN_POOLED_LISTS
from linkloom.operators.blocks import Block, BlockGraph, Columns, on_shelf
from linkloom.operators.indexing import IndexedGraph
from linkloom.plans.packing import unpack
from linkloom.plans.scratch import LoopState, materialize

_PASSES_PER_CHECKPOINT = 6

# A 32-bit code packs a register index, its value, and a tag that distinguishes the members of a sparse sketch.
_CODE_BITS, _VALUE_BITS = 32, 6

# Batch sizes for processing codes and registers.
_STRETCH_CODES = 1 << 16
_STRETCH_REGISTERS = 1 << 18

# Block state keys (``shelf``). Each checkpoint stores its centrality gains under its own key, starting at _GAINS.
_SKETCHES, _FLOORS, _GAINS = range(3)

_EMPTY_CODES = np.empty(0, np.uint32)


class CodeLists(NamedTuple):
    """A ragged array of codes. Dense sketches, which are too large to list their members, have untagged codes."""

    sizes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(
        cls, batches: Iterable[tuple[np.ndarray, np.ndarray]], length: int
    ) -> CodeLists:
        """Build from ``(rows, codes)`` batches sorted by row."""
        sizes = np.zeros(length, int)
        parts = [_EMPTY_CODES]
        for rows, codes in batches:
            if len(rows):
                sizes[rows[0] : rows[-1] + 1] += np.diff(
                    np.searchsorted(rows, np.arange(rows[0], rows[-1] + 2))
                )
                parts.append(codes)
        return cls(sizes, np.concatenate(parts))

    def picked(
        self, indices: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the selected lists as ``(position in indices, code)`` batches. ``ends`` is the cumulative sum of sizes."""
        nonempty = np.flatnonzero(self.sizes[indices])
        sizes = self.sizes[indices[nonempty]]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        shifts = ends[indices[nonempty]] - offsets[1:]
        for start, end in pairwise(
            [
                *np.flatnonzero(np.diff(offsets[:-1] // _STRETCH_CODES, prepend=-1)),
                len(nonempty),
            ]
        ):
            positions = np.repeat(shifts[start:end], sizes[start:end]) + np.arange(
                offsets[start], offsets[end]
            )
            yield np.repeat(nonempty[start:end], sizes[start:end]), self.codes.take(
                positions
            )


class SketchLayout:
    """Encoding and cardinality estimation for sketches with ``2 ** precision`` registers."""

    def __init__(self, precision: int) -> None:
        if not 4 <= precision <= 21:
            raise ValueError(f"precision must be from 4 to 21, not {precision}")
        self.width = 1 << precision
        self.max_members = max(3 * self.width // 32, 7)
        self._register_at = _CODE_BITS - precision
        self._value_at = self._register_at - _VALUE_BITS

    def code(self, registers: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (
            registers.astype(np.uint32) << self._register_at
            | values.astype(np.uint32) << self._value_at
        )

    def member(self, hashes: np.ndarray) -> np.ndarray:
        """Encode 64-bit page hashes as tagged codes."""
        address_bits = _CODE_BITS - _VALUE_BITS
        high_bits, address = np.divmod(hashes.astype(np.uint64), 1 << address_bits)
        registers, tags = np.divmod(address.astype(np.uint32), 1 << self._value_at)
        return self.code(
            registers, 65 - address_bits - np.frexp(high_bits)[1]
        ) | np.maximum(tags, 1)

    def register(self, codes: np.ndarray) -> np.ndarray:
        return codes >> self._register_at

    def value(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self._value_at).astype(np.uint8) & (1 << _VALUE_BITS) - 1

    def tag(self, codes: np.ndarray) -> np.ndarray:
        return codes & (1 << self._value_at) - 1

    def split(self, lists: CodeLists) -> list[np.ndarray]:
        """Split code lists into arrays that compress well: sizes, delta-encoded register indices, values and tags."""
        gaps = (
            np.diff(self.register(lists.codes), prepend=np.uint32(0)) & self.width - 1
        )
        return [lists.sizes, gaps, self.value(lists.codes), self.tag(lists.codes)]

    def joined(
        self, sizes: np.ndarray, gaps: np.ndarray, values: np.ndarray, tags: np.ndarray
    ) -> CodeLists:
        return CodeLists(
            sizes, self.code(np.cumsum(gaps, dtype=np.uint32), values) | tags
        )

    def united(
        self, rows: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate each row's codes. Rows that exceed ``max_members`` keep only the untagged maximum per register."""
        keys = _deduplicate_keys(rows << _CODE_BITS | codes)
        rows = keys >> _CODE_BITS
        codes = keys.astype(np.uint32)
        sizes = np.diff(np.flatnonzero(np.diff(rows, prepend=-1, append=-1)))
        is_dense = np.repeat(sizes > self.max_members, sizes)
        keep_mask = ~is_dense | (np.diff(keys >> self._register_at, append=-1) != 0)
        return rows[keep_mask], (codes - self.tag(codes) * is_dense)[keep_mask]

    def estimate(self, sketches: np.ndarray) -> np.ndarray:
        """Estimate the cardinality for each row of registers (Ertl 2017)."""
        zero_counts = (sketches == 0).sum(axis=1, dtype=np.uint32)
        # Write each value into a float's exponent bits, which is much faster than exponentiation.
        power_sums = (
            ((127 - sketches).astype(np.uint32) << 23)
            .view(np.float32)
            .sum(axis=1, dtype=float)
        )
        term = correction = zero_counts / self.width
        for exponent in range(self.width.bit_length() + 5):
            term = term * term
            correction = correction + term * 2.0**exponent
        estimates = (
            self.width**2
            / (2 * math.log(2))
            / (power_sums - zero_counts + self.width * correction)
        )
        return np.where(zero_counts < self.width, estimates, 0.0)


def estimate_harmonic_sums(graph: IndexedGraph, hub: int, precision: int) -> DataFrame:
    """Return ``(id, centrality)``, summing each sketch's ``growth / d`` over passes d until convergence. Requires an open scope."""
    layout = SketchLayout(precision)
    links = graph.links
    arc_bytes = math.ceil(
        layout.width
        * max(2 * graph.page_count / max(links.count, graph.page_count, 1), 1 / 4)
    )
    blocks = BlockGraph(
        graph.pages, graph.page_count, links, arc_bytes, min_pooled=MIN_POOLED_LISTS
    )
    messages = blocks.start(
        graph.pages.select("id", F.xxhash64("id").alias("hash")),
        partial(_init_block_sketches, layout, hub),
    )
    state, gains = LoopState(messages), []
    for distance in count(-1):
        state_key = _GAINS + len(gains)
        messages = blocks.step(
            messages, partial(_update_block_sketches, layout, distance, state_key)
        )
        if distance > 0 and distance % _PASSES_PER_CHECKPOINT == 0:
            update_count = state.advance(messages, grown=F.sum("tally"))["grown"]
            gains.append(materialize(state.rows.filter(on_shelf(state_key))))
            messages = state.rows.filter(~on_shelf(state_key))
            if not update_count:
                break
    gain_keys = range(_GAINS, _GAINS + len(gains))

    def sum_gains(block: Block) -> Columns:
        return {
            "id": block.ids,
            "centrality": sum(block.kept(state_key)[0] for state_key in gain_keys),
        }

    return blocks.finish(
        reduce(DataFrame.union, gains), sum_gains, "id BIGINT, centrality DOUBLE"
    )


def _init_block_sketches(
    layout: SketchLayout, hub: int, block: Block, pages: Columns
) -> None:
    sketches = CodeLists(np.ones(len(block.ids), int), layout.member(pages["hash"]))
    block.keep(*layout.split(sketches), shelf=_SKETCHES)
    sketch_pass = _SketchPass(block, layout, -2)
    sketch_pass.lags[block.ids == hub] = sketch_pass.front
    sketch_pass.send(CodeLists.of([], len(block.ids)), sketches)


def _update_block_sketches(
    layout: SketchLayout, distance: int, shelf: int, block: Block
) -> None:
    sketch_pass = _SketchPass(block, layout, distance)
    sketches = layout.joined(*block.kept(_SKETCHES))
    if distance > 0:
        sketches, deltas, growth = sketch_pass.absorb(sketches)
        block.keep(
            sum(block.kept(shelf), growth / distance),
            shelf=shelf,
            tally=len(deltas.codes) + int(growth.any()),
        )
    else:
        deltas = sketches if distance == 0 else CodeLists.of([], len(block.ids))
    block.keep(*layout.split(sketches), shelf=_SKETCHES)
    sketch_pass.send(deltas, sketches)


class _SketchPass:
    """A block's state during the pass that extends its sketches to the pages within ``distance`` hops.

    A breadth-first search (BFS) from the hub runs two passes ahead, so that senders learn their slots' floors in time.
    A page's lag is its distance from the hub plus one, or zero until the BFS visits it. A slot's lag is the maximum
    lag of its targets, once all are visited. ``floors`` holds an empty sketch followed by the hub's sketch from each pass.
    """

    def __init__(self, block: Block, layout: SketchLayout, distance: int) -> None:
        self.block = block
        self.layout = layout
        self.distance = distance
        self.front = distance + 3
        self.size = len(block.ids)
        self.outgoing = block.wiring("outgoing")
        incoming = block.wiring("incoming")
        arcs = np.sort(incoming.inputs << 32 | incoming.outputs)
        self.slots = arcs >> 32
        self.targets = arcs & 0xFFFFFFFF
        self.bounds = incoming.bounds
        self.lags, self.slot_lags, self.floors = block.kept(_FLOORS) or (
            np.zeros(self.size, int),
            np.zeros(self.outgoing.bounds[-1], int),
            np.zeros((1, layout.width), np.uint8),
        )
        self.is_addressed = np.zeros(self.size, bool)
        for (
            peer,
            slots,
            targets,
            (frontier, covered, floors, sizes, *_),
        ) in self._mail():
            reached = targets[np.isin(slots, frontier)]
            self.lags[reached[self.lags[reached] == 0]] = self.front
            self.slot_lags[self.outgoing.bounds[peer] + covered] = self.front - 1
            self.floors = (
                np.concatenate([self.floors, floors]) if len(floors) else self.floors
            )
            self.is_addressed[targets[sizes[slots] > 0]] = True

    def absorb(self, sketches: CodeLists) -> tuple[CodeLists, CodeLists, np.ndarray]:
        """Merge incoming codes. Return each page's codes above its floor, the new ones among them, and its cardinality growth."""
        layout, width = self.layout, self.layout.width
        old_floor_idx = self._floor(self.lags, self.distance - 1)
        new_floor_idx = self._floor(self.lags, self.distance)
        floor_sizes = layout.estimate(self.floors)
        growth = floor_sizes[new_floor_idx] - floor_sizes[old_floor_idx]
        ends = np.cumsum(sketches.sizes)
        was_sparse = sketches.sizes > 0
        active = np.flatnonzero(self.is_addressed | (was_sparse & (growth != 0)))
        was_sparse[was_sparse] = layout.tag(sketches.codes[ends[was_sparse] - 1]) > 0
        is_sparse = was_sparse & (floor_sizes[new_floor_idx] == 0)

        incoming = np.zeros((len(active), width), np.uint8)
        page_to_row = np.searchsorted(active, np.arange(self.size))
        for pages, codes in self._offers(self.is_addressed):
            np.maximum.at(
                incoming.ravel(),
                page_to_row.take(pages) * width + layout.register(codes),
                layout.value(codes),
            )
            is_sparse[pages[layout.tag(codes) == 0]] = False
        batches = list(
            pairwise(
                [
                    *range(0, len(active), max(_STRETCH_REGISTERS // width, 1)),
                    len(active),
                ]
            )
        )
        for start, end in batches:
            is_sparse[active[start:end]] &= (incoming[start:end] > 0).sum(
                axis=1, dtype=np.uint32
            ) <= layout.max_members
        members, new_members = self._members(sketches, is_sparse & self.is_addressed)
        is_sparse &= members.sizes <= layout.max_members
        growth[is_sparse] = new_members.sizes[is_sparse]

        selectors = np.zeros(self.size, int)
        selectors[active] = np.where(is_sparse[active], 1, 2)
        sizes, parts = np.zeros((2, self.size), int), ([_EMPTY_CODES], [_EMPTY_CODES])
        for start, end in batches:
            rows = start + np.flatnonzero(~is_sparse[active[start:end]])
            pages = active[rows]
            previous = self.floors[old_floor_idx[pages]]
            floors = self.floors[new_floor_idx[pages]]
            for row, codes in sketches.picked(pages, ends):
                np.maximum.at(
                    previous.ravel(),
                    row * width + layout.register(codes),
                    layout.value(codes),
                )
            merged = np.maximum(np.maximum(previous, floors), incoming[rows])
            previous_sizes = np.where(
                was_sparse[pages], sketches.sizes[pages], layout.estimate(previous)
            )
            growth[pages] = layout.estimate(merged) - previous_sizes
            # A sketch that has just become dense sends all its registers, which signals the switch to its targets.
            previous[was_sparse[pages]] = 0
            for size, part, mask in zip(
                sizes, parts, (merged > floors, merged > np.maximum(previous, floors))
            ):
                size[pages], cells = mask.sum(axis=1, dtype=np.uint32), np.flatnonzero(
                    mask
                )
                part.append(layout.code(cells, merged.take(cells)))
        above_floor, deltas = (
            CodeLists(size, np.concatenate(part)) for size, part in zip(sizes, parts)
        )
        del incoming, parts
        empty = CodeLists.of([], self.size)
        return (
            _select_code_lists(selectors, sketches, members, above_floor),
            _select_code_lists(selectors, empty, new_members, deltas),
            growth,
        )

    def send(self, deltas: CodeLists, sketches: CodeLists) -> None:
        """Send peers the BFS frontier, the slots whose targets are now all visited, the hub's sketch, and the deltas."""
        slots = self.outgoing.outputs
        sources = self.outgoing.inputs
        ends = np.cumsum(deltas.sizes)
        is_covered = np.zeros(self.bounds[-1], bool)
        lags = self.lags[self.targets]
        is_covered[self.slots[lags == self.front]] = True
        is_covered[self.slots[lags == 0]] = False
        floor_idx = self._floor(self.slot_lags, self.distance + 1)
        hub_sketch = self._hub_sketch(sketches)
        active = np.flatnonzero(
            ((self.lags == self.front) | (deltas.sizes > 0))[sources]
        )
        slots, sources = slots[active], sources[active]
        offsets = np.searchsorted(slots, self.outgoing.bounds)
        for peer, (start, end) in enumerate(pairwise(self.outgoing.bounds)):
            peer_slots = slots[offsets[peer] : offsets[peer + 1]] - start
            peer_sources = sources[offsets[peer] : offsets[peer + 1]]
            covered = np.flatnonzero(
                is_covered[self.bounds[peer] : self.bounds[peer + 1]]
            )
            if len(peer_slots) or len(covered) or len(hub_sketch):
                updates = CodeLists.of(
                    self._news(
                        deltas.picked(peer_sources, ends),
                        peer_slots,
                        floor_idx[start:end],
                    ),
                    end - start,
                )
                frontier = _deduplicate_keys(
                    peer_slots[self.lags[peer_sources] == self.front]
                )
                self.block.post(
                    peer, frontier, covered, hub_sketch, *self.layout.split(updates)
                )
        self.block.keep(self.lags, self.slot_lags, self.floors, shelf=_FLOORS)

    def _floor(self, lags: np.ndarray, distance: int) -> np.ndarray:
        """Return the index into ``floors`` for each lag in the given pass. The hub's floor is its own previous sketch."""
        return np.where(
            lags > 0,
            np.clip(distance + 2 - np.maximum(lags, 2), 0, len(self.floors) - 1),
            0,
        )

    def _mail(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Yield ``(peer, arc slots, arc targets, message)`` for each sender, unpacking one message at a time."""
        offsets = np.searchsorted(self.slots, self.bounds)
        for peer in self.block.senders:
            arcs = slice(offsets[peer], offsets[peer + 1])
            yield peer, self.slots[arcs] - self.bounds[peer], self.targets[
                arcs
            ], unpack(self.block.arrived[peer])

    def _offers(self, page_mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of incoming ``(pages, codes)`` for the pages selected by ``page_mask``."""
        for _, slots, targets, message in self._mail() if page_mask.any() else ():
            lists = self.layout.joined(*message[3:])
            arc_mask = page_mask[targets]
            pages = targets[arc_mask]
            for arc, codes in lists.picked(slots[arc_mask], np.cumsum(lists.sizes)):
                yield pages.take(arc), codes

    def _members(
        self, sketches: CodeLists, page_mask: np.ndarray
    ) -> tuple[CodeLists, CodeLists]:
        """Merge incoming codes with the selected pages' sparse sketches. Return all members and the newly added ones."""
        rows = np.repeat(np.arange(self.size), sketches.sizes * page_mask)
        old_keys = (
            rows << _CODE_BITS | sketches.codes[np.repeat(page_mask, sketches.sizes)]
        )
        parts, pending_count = [old_keys], 0
        for pages, codes in self._offers(page_mask):
            parts.append(pages << _CODE_BITS | codes)
            if (pending_count := pending_count + len(codes)) > len(
                parts[0]
            ) + _STRETCH_CODES:
                parts = [_deduplicate_keys(np.concatenate(parts))]
                pending_count = 0
        all_keys = _deduplicate_keys(np.concatenate(parts))
        new_keys = np.delete(all_keys, np.searchsorted(all_keys, old_keys))
        return tuple(
            CodeLists.of([(keys >> _CODE_BITS, keys.astype(np.uint32))], self.size)
            for keys in (all_keys, new_keys)
        )

    def _news(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        slots: np.ndarray,
        floor_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Map ``(arcs, codes)`` batches to ``(slots, codes)``, keeping only the codes above each slot's floor."""
        layout = self.layout
        starts = floor_idx[slots] * self.layout.width
        is_pooled = np.diff(slots, prepend=-1) == 0
        for arcs, codes in batches:
            above_floor = np.flatnonzero(
                layout.value(codes)
                > self.floors.take(starts.take(arcs) + layout.register(codes))
            )
            updates = slots.take(arcs.take(above_floor)), codes.take(above_floor)
            yield (
                layout.united(*updates)
                if is_pooled[arcs[0] : arcs[-1] + 1].any()
                else updates
            )

    def _hub_sketch(self, sketches: CodeLists) -> np.ndarray:
        """Return the hub's registers as one row, if it is in this block. A sparse sketch is not used as a floor."""
        hubs = np.flatnonzero((self.lags == 1) & (self.distance >= 0))
        hub_sketch = self.floors[self._floor(self.lags[hubs], self.distance)]
        for _, codes in sketches.picked(hubs, np.cumsum(sketches.sizes)):
            codes = codes[self.layout.tag(codes) == 0]
            hub_sketch[0, self.layout.register(codes)] = self.layout.value(codes)
        return hub_sketch


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _select_code_lists(selectors: np.ndarray, *options: CodeLists) -> CodeLists:
    """Select each row's code list from ``options[selectors[row]]``."""
    sizes = np.choose(selectors, [option.sizes for option in options])
    codes = np.empty(sizes.sum(), np.uint32)
    for index, option in enumerate(options):
        codes[np.repeat(selectors == index, sizes)] = option.codes[
            np.repeat(selectors == index, option.sizes)
        ]
    return CodeLists(sizes, codes)

"""Binary fuse filters: static sets of 64-bit keys that answer "surely not" or "maybe".

A key's fingerprint is the XOR of three slots in neighbouring segments (Graf and
Lemire, 2022).  A filter takes about 1.13 slots for each key and never misses a
key that it was built from.  Building peels keys that are alone in a slot, all
of them at once, until none is left.
"""

from __future__ import annotations

import math

import numpy as np

from ledgerlens.llm.texts import mix

FINGERPRINT = np.uint16  # a foreign key passes once in 65,536 times


class FuseFilter:
    def __init__(self, seed: int, segment: int, prints: np.ndarray):
        self.seed, self.segment, self.prints = seed, segment, prints

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three slots of each key, and its fingerprint."""
        hashes = mix(keys + np.uint64(self.seed))
        starts = np.uint64(len(self.prints) - 2 * self.segment)
        first = ((hashes >> np.uint64(32)) * starts) >> np.uint64(32)
        inside = np.uint64(self.segment - 1)
        second = (first + np.uint64(self.segment)) ^ ((hashes >> np.uint64(18)) & inside)
        third = (first + np.uint64(2 * self.segment)) ^ (hashes & inside)
        return np.stack([first, second, third]).astype(np.int64), mix(hashes).astype(FINGERPRINT)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
        wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        size = (max(1, math.ceil(wanted / segment) - 2) + 2) * segment
        seed = 0
        while True:
            made = cls(seed, segment, np.zeros(size, FINGERPRINT))
            slots, prints = made._slots(keys)
            peeled = _peel(slots, size)
            if sum(len(key) for key, _ in peeled) == len(keys):
                break
            seed += 1
        for key, slot in reversed(peeled):
            made.prints[slot] = prints[key] ^ np.bitwise_xor.reduce(made.prints[slots[:, key]], axis=0)
        return made

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots, prints = self._slots(keys)
        return np.bitwise_xor.reduce(self.prints[slots], axis=0) == prints

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment], "<i8").tobytes() + self.prints.astype("<u2").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        seed, segment = np.frombuffer(data, "<i8", 2)
        return cls(int(seed), int(segment), np.frombuffer(data, "<u2", offset=16))


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rounds of (keys, their own slots): each key alone in that slot once the rounds before are gone."""
    uses = np.bincount(slots.ravel(), minlength=size)
    total = np.zeros(size, np.int64)  # of the numbers of the keys that use a slot
    np.add.at(total, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    alone, rounds = np.flatnonzero(uses == 1), []
    while len(alone):
        key, at = np.unique(total[alone], return_index=True)
        rounds.append((key, alone[at]))
        touched = slots[:, key].ravel()
        np.subtract.at(uses, touched, 1)
        np.subtract.at(total, touched, np.tile(key, 3))
        touched = np.unique(touched)
        alone = touched[uses[touched] == 1]
    return rounds

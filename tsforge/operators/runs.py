"""Runs of equal labels, held as intervals that merge in any order of arrival."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Runs:
    """Intervals [start, end) of consecutive indexes with one label each; sorted, disjoint and as long as possible."""

    start: np.ndarray
    end: np.ndarray
    label: np.ndarray

    @classmethod
    def merged(cls, start: np.ndarray, end: np.ndarray, label: np.ndarray) -> Runs:
        """Join intervals that touch or overlap and agree in label. Intervals that overlap always agree."""
        order = np.argsort(start, kind="stable")
        start, end, label = start[order], end[order], label[order]
        if not len(start):
            return cls(start, end, label)
        reached = np.maximum.accumulate(end)
        first = np.concatenate([[True], (start[1:] > reached[:-1]) | (label[1:] != label[:-1])])
        at = np.flatnonzero(first)
        return cls(start[at], np.maximum.reduceat(end, at), label[at])

    def add(self, other: Runs) -> Runs:
        joined = (np.concatenate([getattr(self, f), getattr(other, f)]) for f in ("start", "end", "label"))
        return Runs.merged(*joined)

    def segments(self) -> np.ndarray:
        """Rows (start, end, samples) of the runs of label 1, where missing indexes don't interrupt a run."""
        if not len(self.start):
            return np.empty((0, 3), np.int64)
        at = np.flatnonzero(np.concatenate([[True], self.label[1:] != self.label[:-1]]))
        last = np.concatenate([at[1:], [len(self.start)]]) - 1
        rows = np.stack([self.start[at], self.end[last], np.add.reduceat(self.end - self.start, at)], axis=1)
        return rows[self.label[at] == 1]

"""Numbers as bytes that compress well: all first bytes, then all second ones and so on, as most high bytes are zero."""

from __future__ import annotations

import numpy as np


def to_planes(numbers: np.ndarray) -> bytes:
    return numbers.view("u1").reshape(len(numbers), -1).T.tobytes()


def from_planes(planes: bytes | np.ndarray, kind: str | np.dtype) -> np.ndarray:
    kind = np.dtype(kind)
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(kind.itemsize, -1).T).view(kind)[:, 0]

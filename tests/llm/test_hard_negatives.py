"""Hard negatives against a comparison of all rows, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from daycast.llm import hard_negatives
from daycast.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, block int"  # the last two clash with inner names


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    used: dict[int, tuple] = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        used[vec_id] = min(used.get(vec_id, row), row)
    found = set()
    for anchor, (label, vector) in used.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id, theirs) for vec_id, (theirs, other) in used.items() if vec_id != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            near = [row for row in scored if row[2] != label and 80 * -score <= 100 * -row[0] <= 100 * -score][:5]
            found |= {(anchor, positive, rank + 1, row[1], -score, -row[0]) for rank, row in enumerate(near)}
    return found


def test_the_curve_visits_neighbours_in_turn():
    side = np.arange(8)
    cells = np.array([(x, y, z) for x in side for y in side for z in side])
    keys = [key.tobytes() for key in hilbert_keys(cells, 3)]
    assert len(set(keys)) == len(keys)
    path = cells[np.argsort(np.array([int.from_bytes(key) for key in keys]))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(8)]
    rows = []
    for vec_id in range(600):
        centre = rng.choice(centres)
        vector = centre if rng.random() < 0.2 else [x + rng.gauss(0, 0.05) for x in centre]
        rows.append((vec_id, vector, rng.randint(0, 3), "x", 1))
    rows += [(600, None, 1, "x", 1), (700, [0.5, None], 1, "x", 1), (800, [float("nan")] * 6, 1, "x", 1), (900, [0.1] * 6, None, "x", 1)]
    rows += [(None, [0.1] * 6, 1, "x", 1), (20, [0.5] * 6, 0, "x", 1), (1000, [], 2, "x", 1), (1001, [0.4], 2, "x", 1), rows[40]]
    for name, size in (("BLOCK_ROWS", 16), ("GROUP", 20), ("SLICES", 3)):
        monkeypatch.setattr(hard_negatives, name, size)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda vec_id: vec_id % 10 == 0).collect()
    assert len(found) > 500
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == plain_negatives(rows, 10)


def test_zone_maps_leave_distant_blocks_unread():
    import pyarrow as pa

    whole = pa.table({"id": [0], "label": [1], "vector": [[10, 0]], "lows": [[50]], "highs": [[100]]})
    anchors = hard_negatives._Anchors(whole, 2, np.int64)
    zones = pa.record_batch({
        "members": [9, 9, 9, 9], "label_low": [2, 2, 1, 2], "label_high": [2, 2, 1, 2],
        "low": [[6, 0], [-9, 0], [6, 0], [11, 0]], "high": [[9, 5], [4, 9], [9, 5], [20, 9]],
    })
    # The second lies below the window, the third has the anchor's own label, the fourth lies above.
    assert hard_negatives._needed(anchors, zones, 2, False, 5).tolist() == [True, False, False, False]


def test_tables_without_anchors_have_no_negatives(spark):
    rows = spark.createDataFrame([(1, [0.5], 1, "x", 1)], SCHEMA)
    assert mine_hard_negatives(rows, lambda vec_id: vec_id % 10 == 0).collect() == []
    assert mine_hard_negatives(rows.limit(0), lambda vec_id: vec_id % 10 == 0).collect() == []

"""Putting a block of texts together holds its token ids only once."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from larder.llm.byte_bpe import assemble
from larder.llm.words import pack


def test_assembling_a_block_keeps_one_copy_of_its_ids():
    # Made-up block: 400 texts, one of them empty, over three words of one, two and no tokens.
    sizes = [0, *[5_000] * 399]
    numbers = np.arange(sum(sizes), dtype=np.uint32) % 3
    planes = numbers.view(np.uint8).reshape(-1, 4).T.tobytes()
    texts = pa.table({
        "doc_ids": [list(range(400))], "sizes": [sizes],
        "numbers": pa.array([pa.compress(planes, "zstd", asbytes=True)], pa.binary()),
    })
    words = pack(number=pa.array([0, 1, 2], pa.int32()), length=pa.array([1, 2, 0], pa.int32()))
    coded = pa.table({"words": [words], "ids": [pack(id=pa.array([7, 8, 9], pa.uint32()))]})
    tracemalloc.start()
    try:
        out = assemble(texts, coded)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    found = out["ids"].to_pylist()
    assert found[0] == b"" and np.frombuffer(found[1], "<u4")[:6].tolist() == [7, 8, 9, 7, 8, 9]
    assert sum(map(len, found)) == 4 * len(numbers)
    assert peak < 2.5 * numbers.nbytes

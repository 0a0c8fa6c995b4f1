"""Long texts are worked through in blocks, with the results of one pass."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from flightlake.llm import jaccard_join, neighbour_quality, quality_rules
from flightlake.llm import text as T
from tests.llm.conftest import prose

TEXTS = [prose(1, 900) + "\n" + "x" * 700 + "\n" + prose(2, 40), "", "one", "  a  b\n a b \n\n", None, "é 𝔘 " * 90]


@pytest.mark.parametrize("texts", [TEXTS, TEXTS[:1], ["y" * 1000], [""]])
def test_blocks_change_nothing(texts, monkeypatch):
    column = pa.array(texts, pa.string())

    def results() -> list[np.ndarray]:
        return [*quality_rules._statistics(column), neighbour_quality.terms(column), *jaccard_join.shingle_hashes(column)]

    whole = results()
    for size in (64, 333):
        monkeypatch.setattr(T, "SLICE_BYTES", size)
        for a, b in zip(whole, results(), strict=True):
            np.testing.assert_array_equal(a, b)

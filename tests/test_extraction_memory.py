"""Test that workers hold one page at a time as Python objects, regardless of batch size. All pages are synthetic."""

import gc
import tracemalloc

import pyarrow as pa
import pytest

from pricesift.operators import candidates

find_candidates = candidates.find_candidates.__wrapped__


def measure_peak_memory(
    markup: str | None, responses: str | None, num_pages: int
) -> tuple[int, pa.Array]:
    columns = [
        pa.array([text] * num_pages, pa.string()) for text in (markup, responses)
    ]
    tracemalloc.start()
    try:
        result = find_candidates(*columns)
        return tracemalloc.get_traced_memory()[1], result
    finally:
        tracemalloc.stop()


def test_peak_memory_is_bounded_with_large_texts():
    peak_bytes, result = measure_peak_memory(
        f"<p>{'word ' * 2000}</p><b>9.99 €</b>", None, 1000
    )
    assert len(result.flatten()) == 1000 and peak_bytes < 2**21


def test_peak_memory_is_bounded_with_many_candidates():
    peak_bytes, result = measure_peak_memory("<b>9.99</b>" * 25, str([7.5] * 25), 1000)
    assert len(result.flatten()) == 50_000 and peak_bytes < 2**21


@pytest.mark.parametrize("pages_per_batch", [10, 1000])
def test_processed_markup_is_freed_with_gc_disabled(monkeypatch, pages_per_batch):
    monkeypatch.setattr("pricesift.operators.markup.CHARACTERS_PER_ROOT", 200_000)
    pages = pa.array(
        [
            f"<div><script>{'call(); ' * (1000 + i)}</script><b>9.99</b></div>"
            for i in range(1000)
        ]
    )
    batches = [
        pages[start : start + pages_per_batch]
        for start in range(0, len(pages), pages_per_batch)
    ]
    gc.disable()
    tracemalloc.start()
    try:
        num_candidates = sum(
            len(find_candidates(batch, pa.nulls(len(batch), pa.string())).flatten())
            for batch in batches
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert num_candidates == 1000 and peak_bytes < 2**21


def test_chunking_keeps_candidates_aligned_with_pages(monkeypatch):
    markup = pa.array(
        [None, "<b>1</b><i>2</i><u>3</u>", "", "<b>4</b>", "none", "<b>5</b>"]
    )
    responses = pa.array(["[6]", None, None, "{", None, '{"price": 7}'])
    single_chunk_result = find_candidates(markup, responses)
    monkeypatch.setattr(candidates, "CANDIDATES_PER_PACK", 2)
    assert find_candidates(markup, responses) == single_chunk_result
    assert single_chunk_result.value_lengths().to_pylist() == [1, 3, 0, 1, 0, 2]
    assert len(find_candidates(markup[:0], responses[:0])) == 0

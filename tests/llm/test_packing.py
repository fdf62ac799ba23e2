import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm import queries
from runrate.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from runrate.llm.packing_plan import Placement, split_equal_groups, plan_packing
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"


def count_sequences(pieces: Iterable[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences in (sequence, offset, length) triples, asserting no gaps or overflow."""
    filled = defaultdict(int)
    for sequence, offset, length in sorted(pieces):
        assert offset == filled[sequence]
        filled[sequence] += length
    assert list(filled) == list(range(len(filled)))
    assert max(filled.values(), default=0) <= capacity
    return len(filled)


def expand_packing_plan(plan: list[Placement]) -> list[tuple[int, int, int]]:
    return [
        (
            entry.first_sequence + row,
            entry.first_offset + column * entry.length,
            entry.length,
        )
        for entry in plan
        for row, column in (
            divmod(index, entry.per_sequence) for index in range(entry.n_pieces)
        )
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30)),
    st.floats(0, 1),
    st.integers(1, 12),
)
def test_plan_places_every_piece_exactly_once(histogram, large_share, n_groups):
    pieces = expand_packing_plan(plan_packing(histogram, 40, large_share, n_groups))
    count_sequences(pieces, 40)
    assert Counter(length for *_, length in pieces) == histogram


def test_groups_have_equal_cardinality_and_round_up():
    groups = split_equal_groups({9: 1, 8: 3, 7: 1, 5: 4}, n_groups=3)
    assert {size: list(group) for size, group in groups.items()} == {
        9: [[9, 1], [8, 2]],
        8: [[8, 1], [7, 1], [5, 1]],
        5: [[5, 3]],
    }


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(expand_packing_plan(plan_packing(histogram, 100, 1.0, 5)), 100)
        == 1100
    )
    assert (
        count_sequences(expand_packing_plan(plan_packing(histogram, 100, 0.2, 5)), 100)
        == 900
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {length: 10**10 // (100 + length) for length in range(1, 4097)}
    plan = plan_packing(histogram, 4096, 0.3, 512)
    n_sequences = max(
        entry.first_sequence + entry.n_pieces // entry.per_sequence for entry in plan
    )
    assert len(plan) < 5 * 4096
    assert (
        n_sequences
        < 1.002 * sum(length * count for length, count in histogram.items()) / 4096
    )


def test_documents_round_trip_through_packed_sequences(spark, encode, any_size):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, *map(prose, range(60), range(60))]
        )
    )
    rows += [(None, "no id"), *[(99, "a repeated row")] * 40]
    packed = pack(
        tokenize_and_chunk(
            with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows), "piece"), 64
        ),
        64,
    )
    count_sequences(packed.select("sequence_id", "offset", "length").collect(), 64)
    actual = Counter()
    for _, token_ids, doc_ids, offsets in assemble_sequences(packed).collect():
        pieces = np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
        actual.update(zip(doc_ids, map(tuple, pieces)))
    encoded = [(doc_id, (*encode(text), 1)) for doc_id, text in rows]
    expected = [
        (i, ids[pos : pos + 64]) for i, ids in encoded for pos in range(0, len(ids), 64)
    ]
    assert actual == Counter(expected)


def test_packing_does_not_depend_on_partitions_or_extra_columns(spark):
    pieces = table(
        spark, PIECE_SCHEMA, [(doc_id, 0, doc_id % 7 + 1) for doc_id in range(200)]
    )
    repartitioned = with_conflicting_columns(
        pieces.repartition(5), "offset", "first_rank"
    )
    expected = pack(pieces, 10)
    assert collect_sorted_by_id(
        pack(repartitioned, 10).select(*expected.columns)
    ) == collect_sorted_by_id(expected)


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(tokenize_and_chunk(make_documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack(table(spark, PIECE_SCHEMA, [(1, 0, 11), (2, 0, None), (3, 0, 10)]), 10)


def test_sample_documents_are_packed_with_minimal_padding(spark, sample_tables, encode):
    docs = collect_sorted_by_id(queries.read_table(spark, sample_tables, "documents"))
    ids_by_doc = {
        doc["doc_id"]: np.array([*encode(doc["text"]), 1], "<u4") for doc in docs
    }
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    for row in pieces:
        expected_ids = ids_by_doc[row.doc_id][row.start : row.start + 4096]
        assert (row.start, row.length) == (4096 * row.piece, len(expected_ids))
        assert row.ids_crc32 == zlib.crc32(expected_ids)
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in pieces) == total_tokens
    placements = [(row.sequence_id, row.offset, row.length) for row in pieces]
    assert count_sequences(placements, 4096) <= math.ceil(total_tokens / 4096) + 1

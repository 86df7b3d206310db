import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aeroclime.llm import queries
from aeroclime.llm.bin_genetics import (
    best_fit,
    crossover,
    evolve,
    fitness,
    init_population,
    mutate,
)
from aeroclime.llm.packing import (
    SearchConfig,
    _evolve_islands,
    assemble,
    pack,
    search_packing,
)
from aeroclime.llm.tokens import ID_DTYPE, tokenize, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
)

ITEM_COUNTS_STRATEGY = st.dictionaries(
    st.integers(1, 40), st.integers(1, 30), max_size=25
)


def assert_valid_packing(packing, item_counts, capacity):
    packed_counts = Counter()
    for pattern, n_bins in packing.items():
        assert n_bins > 0 and 0 < sum(pattern) <= capacity
        packed_counts.update(
            {
                length: n_bins * n_per_bin
                for length, n_per_bin in Counter(pattern).items()
            }
        )
    assert packed_counts == Counter(item_counts)


def assert_valid_sequences(rows, tokenized_docs, capacity):
    """Assert that chunks match their documents and are packed contiguously. Return the number of sequences."""
    expected = []
    for doc_id, ids in tokenized_docs:
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], ID_DTYPE)),
                )
            )
    assert Counter(row[:5] for row in rows) == Counter(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(ITEM_COUNTS_STRATEGY)
def test_best_fit_on_counts_matches_per_item_best_fit(item_counts):
    bin_loads = []
    for length in sorted(Counter(item_counts).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 40), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(map(sum, best_fit(Counter(), item_counts, 40).elements())) == sorted(
        bin_loads
    )


@settings(deadline=None)
@given(ITEM_COUNTS_STRATEGY, st.integers())
def test_crossover_and_mutation_pack_every_item_exactly_once(item_counts, seed):
    rng = Random(seed)
    parent_a, parent_b, parent_c = init_population(item_counts, 40, 3, rng)
    children = (
        crossover(parent_a, parent_b, 40, rng),
        crossover(parent_c, parent_a, 40, rng),
        mutate(parent_a, 40, rng),
    )
    for packing in (parent_b, *children):
        assert_valid_packing(packing, item_counts, 40)


def generate_triplet_items(n_bins):
    """Generate item triplets that exactly fill bins of capacity 1,000, a classic hard case for best-fit decreasing."""
    rng, item_counts = Random(5), Counter()
    for _ in range(n_bins):
        large_item = rng.randint(380, 490)
        small_item = rng.randint(250, (1000 - large_item) // 2)
        item_counts.update([large_item, small_item, 1000 - large_item - small_item])
    return dict(item_counts)


def test_evolution_improves_on_initial_population():
    population = init_population(generate_triplet_items(300), 1000, 6, Random(0))
    assert fitness(evolve(population, 1000, 6, 150, Random(0))[0]) < min(
        map(fitness, population)
    )


def test_best_packing_migrates_to_next_island():
    last_island = pa.record_batch({"island": [2], "rank": [0]})
    (batch,) = _evolve_islands(
        generate_triplet_items(50),
        1000,
        SearchConfig(islands=3),
        0,
        iter([last_island]),
    )
    *population, migrant = batch.to_pylist()
    assert {row["island"] for row in population} == {2} and migrant["island"] == 0
    assert migrant["kinds"] == population[0]["kinds"] and migrant["n_bins"] == min(
        row["n_bins"] for row in population
    )


def test_island_search_beats_best_fit_at_scale_and_is_deterministic(spark):
    item_counts = {
        length: n * 10**9 for length, n in generate_triplet_items(300).items()
    }
    packing = search_packing(spark, item_counts, 1000)
    assert_valid_packing(packing, item_counts, 1000)
    assert packing.total() < 0.95 * best_fit(Counter(), item_counts, 1000).total()
    assert search_packing(spark, item_counts, 1000) == packing


def test_packs_edge_case_duplicate_and_equal_length_documents(spark):
    path = tokenizer_file(queries.BYTE_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 9000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *["the same length"] * 200,
    ]
    texts += ["twice", "twice", "no id"]
    doc_ids = [*range(len(texts) - 3), -1, -1, None]
    tokens_df = tokenize(documents(spark, texts, doc_ids), path, 2).selectExpr(
        "*", "0 AS length", "0 AS position"
    )
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    expected = [
        (doc_id, [*encoding.ids, 2]) for doc_id, encoding in zip(doc_ids, encodings)
    ]
    placements_df = pack(tokens_df, 64, SearchConfig(islands=2, epochs=2))
    sequences = collect_by_id(assemble(tokens_df, placements_df), "sequence_id")
    ids_by_doc = dict(expected)
    assert assert_valid_sequences(placements_df.collect(), expected, 64) == len(
        sequences
    )
    for row in placements_df.collect():
        packed_ids = np.frombuffer(sequences[row.sequence_id].ids, ID_DTYPE)[
            row.offset :
        ].tolist()
        assert (
            packed_ids[: row.length]
            == ids_by_doc[row.doc_id][row.start :][: row.length]
        )


def test_packing_handles_empty_input(spark):
    assert queries.build_training_sequences(documents(spark, [])).count() == 0
    assert (
        pack(
            spark.createDataFrame([(1, None), (2, b"")], "doc_id long, ids binary")
        ).count()
        == 0
    )


def test_packing_is_near_optimal_on_sample_data(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    sample = read_sample_table(data_dir, "documents")
    expected = [
        (row["doc_id"], [*tokenizer.encode(row["text"] or "").ids, 2]) for row in sample
    ]
    n_sequences = assert_valid_sequences(
        queries.packed_sequences(spark, data_dir).collect(), expected, 1024
    )
    assert n_sequences <= 1.005 * sum(len(ids) for _, ids in expected) / 1024

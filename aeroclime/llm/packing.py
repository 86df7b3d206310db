"""Pack documents into fixed-capacity training sequences.

Spark computes a histogram of piece lengths, which an island-model genetic algorithm then bin-packs. Each island runs as
one task and migrates its best packing to the next island between epochs. The best overall packing defines a list of
slots per length, and pieces are assigned to those slots by a single global sort. The whole corpus is therefore solved
as one packing problem, and the pieces of a given length do not have to fit in a single task.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aeroclime.llm.arrays import Batches
from aeroclime.llm.bin_genetics import Packing, evolve, fitness, init_population
from aeroclime.llm.tokens import ID_DTYPE
from aeroclime.operators.frames import in_order, summarize
from aeroclime.operators.lookup import join_null_safe
from aeroclime.session import materialize

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
POPULATION_SCHEMA = (
    "island int, rank int, n_bins bigint, kinds array<array<int>>, counts array<bigint>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Each island holds `population` packings and produces `births` offspring per epoch."""

    islands: int = 6
    epochs: int = 3
    population: int = 6
    births: int = 40
    seed: int = 0


def _split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split each document's packed ids into pieces of `capacity` tokens. Only the first piece may be shorter."""
    with_token_counts = tokens.selectExpr(
        "doc_id", "ids AS all_ids", f"length(ids) DIV {ID_DTYPE.itemsize} AS n"
    )
    exploded = with_token_counts.selectExpr(
        "*", f"explode(sequence(0, int((n - 1) DIV {capacity}))) AS piece"
    )
    with_end_offsets = exploded.selectExpr(
        "*", f"(n - 1) % {capacity} + 1 + piece * {capacity}L AS end"
    )
    return with_end_offsets.filter("end > 0").selectExpr(
        "doc_id",
        "piece",
        f"greatest(end - {capacity}, 0) AS start",
        "end - start AS length",
        f"substring(all_ids, int(start * {ID_DTYPE.itemsize} + 1), int(length * {ID_DTYPE.itemsize})) AS ids",
        "crc32(ids) AS ids_crc32",
    )


def _row_to_packing(row: dict) -> Packing:
    return Counter(dict(zip(map(tuple, row["kinds"]), row["counts"])))


def _evolve_islands(
    items: dict[int, int],
    capacity: int,
    search: SearchConfig,
    epoch: int,
    batches: Batches,
) -> Batches:
    """Evolve each island in the partition and migrate a copy of its best packing to the next island in the ring."""
    rows = sorted(
        (row for batch in batches for row in batch.to_pylist()),
        key=lambda row: (row["island"], row["rank"]),
    )
    for island, members in groupby(rows, lambda row: row["island"]):
        rng = Random(f"{search.seed} {epoch} {island}")
        parents = (
            list(map(_row_to_packing, members))
            if epoch
            else init_population(items, capacity, search.population, rng)
        )
        survivors = evolve(parents, capacity, search.population, search.births, rng)
        output_packings = [*survivors, survivors[0]]
        yield pa.record_batch(
            {
                "island": pa.array(
                    [island] * len(survivors) + [(island + 1) % search.islands],
                    pa.int32(),
                ),
                "rank": pa.array(
                    [*range(len(survivors)), search.population], pa.int32()
                ),
                "n_bins": pa.array(
                    [fitness(packing)[0] for packing in output_packings], pa.int64()
                ),
                "kinds": pa.array(
                    [list(packing) for packing in output_packings],
                    pa.list_(pa.list_(pa.int32())),
                ),
                "counts": pa.array(
                    [list(packing.values()) for packing in output_packings],
                    pa.list_(pa.int64()),
                ),
            }
        )


def search_packing(
    spark: SparkSession,
    items: dict[int, int],
    capacity: int,
    search: SearchConfig = SearchConfig(),
) -> Packing:
    """Return the best packing found for `items`, a mapping of length to count. Task retries are deterministic."""
    population = spark.range(search.islands, numPartitions=search.islands).selectExpr(
        "int(id) AS island", "0 AS rank"
    )
    for epoch in range(search.epochs):
        if epoch:
            population = population.repartitionById(search.islands, "island")
        population = population.mapInArrow(
            partial(_evolve_islands, items, capacity, search, epoch), POPULATION_SCHEMA
        )
    return _row_to_packing(
        population.orderBy("n_bins", "rank", "island").first().asDict()
    )


def _slot_runs(packing: Packing) -> np.ndarray:
    """Build one run of slots per bin pattern and piece length, sorted by length.

    Returns five parallel arrays: length, total slots, slots per bin, first bin and offset within the bin.
    """
    runs, first_bin = [], 0
    for pattern, n_bins in sorted(packing.items(), reverse=True):
        offset = 0
        for length, slots_per_bin in Counter(pattern).items():
            runs.append(
                (length, slots_per_bin * n_bins, slots_per_bin, first_bin, offset)
            )
            offset += slots_per_bin * length
        first_bin += n_bins
    return np.array(sorted(runs), np.int64).reshape(-1, 5).T


def pack(
    tokens: DataFrame, capacity: int = 1024, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Split documents (doc_id and packed ids) into pieces and assign each to a sequence of at most `capacity` tokens.

    Returns doc_id, piece (zero-based), start, length, ids_crc32, sequence_id (zero-based) and the piece's offset in
    that sequence, with no gaps. Only documents longer than `capacity` are split, and only the first piece may be
    shorter than `capacity`. Documents with null or empty ids produce no pieces.

    Duplicate rows and null doc_ids are kept. Pieces of equal length are assigned to slots in doc_id order. Other
    columns are ignored, and empty input produces empty output.
    """
    pieces = materialize(_split_into_pieces(tokens, capacity).select(*PIECE_COLUMNS))
    items = dict(sorted(summarize(pieces, ["length"], "count(*)").collect()))
    best_packing = search_packing(tokens.sparkSession, items, capacity, search)
    lengths, n_slots, slots_per_bin, first_bins, offsets = _slot_runs(best_packing)
    first_positions = 1 + np.cumsum(n_slots) - n_slots

    def assign_slots(batches: Batches) -> Batches:
        for batch in batches:
            positions = batch["position"].to_numpy()
            run = np.searchsorted(first_positions, positions, "right") - 1
            bin_index, slot_index = np.divmod(
                positions - first_positions[run], slots_per_bin[run]
            )
            assigned = batch.select(PIECE_COLUMNS).append_column(
                "sequence_id", pa.array(first_bins[run] + bin_index)
            )
            yield assigned.append_column(
                "offset", pa.array(offsets[run] + slot_index * lengths[run])
            )

    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in pieces.dtypes)
        + ", sequence_id bigint, offset bigint"
    )
    return in_order(
        pieces, "length", "doc_id", "piece", "start", "ids_crc32"
    ).mapInArrow(assign_slots, schema)


def assemble(tokens: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build the training sequences from `tokens` and the `assignments` returned by `pack`.

    Returns sequence_id, packed ids, doc_ids and offsets. This is the only step that shuffles token ids. The job fails
    if a piece's checksum no longer matches, since that means the tokens changed after packing.
    """
    pieces = _split_into_pieces(
        tokens, assignments.selectExpr("coalesce(max(length), 1)").first()[0]
    ).dropDuplicates(PIECE_COLUMNS)
    ids_expr = "coalesce(ids, raise_error('The tokens have changed since they were packed.')) AS ids"
    sorted_parts_expr = (
        f"sort_array(collect_list(struct(offset, doc_id, {ids_expr}))) AS parts"
    )
    return summarize(
        join_null_safe(assignments, pieces, PIECE_COLUMNS, "left"),
        ["sequence_id"],
        sorted_parts_expr,
    ).selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )

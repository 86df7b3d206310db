"""Score documents with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A text is tokenized into ASCII-lowercased words plus one end token. The root is a unigram distribution over the
vocabulary, and deeper nodes are contexts of one or more tokens. Every n-gram that reaches a small, fixed minimum count
is a candidate, and a context is retained only if its next-token distribution diverges significantly from that of its
suffix. Each token is scored in the longest retained context.

The tree grows with the corpus, so it stays in a distributed table keyed by a 64-bit hash of each n-gram. A retained
context multiplies its suffix's probabilities by a backoff weight, and those of its explicit continuations by an
additional lift. A text's log-probability is therefore a sum over its n-grams, which can be looked up independently.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from aeroclime.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    flatten,
    parent_indices,
    places,
    split_batches,
)
from aeroclime.llm.relations import select_id_and_text, stored
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.session import setting

# Words never contain spaces, so the leading space keeps these sentinels distinct from real words.
START, END = (
    np.array([xxh64_intdigest(b" start"), xxh64_intdigest(b" end")], np.uint64)
    .view(np.int64)
    .tolist()
)
KEY_MULTIPLIER = 0x2545F4914F6CDD1D
ROOT_SMOOTHING = 0.5
SHORT_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
SPLIT_BATCH_BYTES = 256 << 10
COUNT_BATCH_BYTES = 4 << 20
BUCKET_TOKENS = 500_000
BUCKET_TEXT_BYTES = 16 << 20
BUCKET_TREE_ROWS = 1_000_000
RANKED_SYMBOLS = 1 << 18
FILTER_BLOCKS, BLOCK_SLOTS = 64, 1 << 21
HEAD_ENDINGS = 1 << 21
SCORING_PASSES = 2
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TERMS = ("n_known", "base_score", "gain")
SUMS = ("n_tokens", *TERMS)
BATCH_STATE_TYPE = pa.struct(
    {
        "n_docs": "int64",
        "docs": "binary",
        "sums": "binary",
        "n_keys": "int64",
        "times": "binary",
        "users": "binary",
    }
)
LOOKUP_REQUEST_SCHEMA = pa.schema(
    {"origin": "int64", "bucket": "int64", "ledger": BATCH_STATE_TYPE, "keys": "binary"}
)
LOOKUP_RESPONSE_SCHEMA = pa.schema(
    {
        "origin": "int64",
        "bucket": "int64",
        "ledger": BATCH_STATE_TYPE,
        "sizes": "binary",
        "terms": "binary",
    }
)


@dataclass(frozen=True)
class TreeConfig:
    """Parameters for selecting, pruning and smoothing contexts.

    An n-gram needs at least `min_count` occurrences, regardless of corpus size. A context is retained if its count
    times its Kullback-Leibler divergence from its suffix exceeds `penalty` nats per added probability. `discount` is
    subtracted from each count, and that mass plus `prior` pseudo-counts is spread over the suffix's distribution.
    """

    max_context: int = 3
    min_count: int = 3
    penalty: float = 3.0
    discount: float = 0.75
    prior: float = 10.0


class LanguageModel(NamedTuple):
    """A trained tree with its maximum context length and its total and distinct training token counts.

    The tree has one row per word, retained context and explicit continuation: its `key`, its count `n`, its log10
    `lift` and `backoff` where applicable, and its `n_known` and `base_score` relative to an unknown token.
    """

    tree: DataFrame
    max_context: int
    n_tokens: int
    n_distinct: int


def _root_denominator(n_tokens: int, n_distinct: int) -> float:
    """Return the smoothed unigram denominator, reserving probability mass for one unknown token."""
    return n_tokens + ROOT_SMOOTHING * (n_distinct + 1)


def _mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers ^= numbers >> shift
        numbers *= multiplier
    numbers ^= numbers >> 31
    return numbers


def _span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans are hashed in vectorized steps of eight bytes."""
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = _mix64(
        sizes.astype(np.uint64) * KEY_MULTIPLIER
        + (windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    )
    for offset in range(8, SHORT_WORD_BYTES, 8):
        idx = np.flatnonzero(sizes > offset)
        hashes[idx] = _mix64(
            hashes[idx]
            + (
                windows[starts[idx] + offset]
                & LOW_BYTE_MASKS[np.minimum(sizes[idx] - offset, 8)]
            )
        )
    for idx in np.flatnonzero(sizes > SHORT_WORD_BYTES):
        hashes[idx] = xxh64_intdigest(data[starts[idx] : starts[idx] + sizes[idx]])
    return hashes.view(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    data, offsets = flatten(words)
    return _span_hashes(data, offsets[:-1], np.diff(offsets))


def string_keys(ngrams: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each column of symbols into an n-gram key. A single symbol is its own key."""
    return reduce(
        lambda keys, symbols: (keys ^ (keys >> 32 & 0xFFFFFFFF)) * KEY_MULTIPLIER
        + symbols,
        ngrams,
    )


def _split_into_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text into START, its word hashes and END. Return the symbols and the symbol count per text."""
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(batch["text"].cast(pa.string())), "", " "
    )
    data, byte_offsets = flatten(normalized)
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    starts, ends = (
        np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
    )
    offsets = np.searchsorted(starts, byte_offsets) + 2 * np.arange(len(byte_offsets))
    symbols = np.zeros(offsets[-1], np.int64)
    symbols[offsets[:-1]], symbols[offsets[1:] - 1] = START, END
    symbols[symbols == 0] = _span_hashes(data, starts, ends - starts)
    return symbols, np.diff(offsets)


def _batch_to_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's symbols and per-text offsets. Tokenize in chunks, as it uses many times the text's memory."""
    symbols, sizes = zip(
        *map(_split_into_symbols, split_batches([batch], n_bytes=SPLIT_BATCH_BYTES))
    )
    return np.concatenate(symbols), sizes_to_offsets(np.concatenate(sizes))


def _extract_ngrams(symbols: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Return one column per position in `ends`, holding the `depth` + 1 symbols that end there."""
    return np.stack([symbols[ends - lag] for lag in range(depth, -1, -1)])


def _rolling_keys(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Hash each symbol with its `depth` predecessors. Keys whose window crosses a text boundary are invalid."""
    return string_keys(np.roll(symbols, lag) for lag in range(depth, -1, -1))


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition keys into equal-width buckets."""
    return (keys >> 32) * n_buckets >> 32


def _count_symbols(batches: Batches) -> Batches:
    for batch in split_batches(batches, n_bytes=COUNT_BATCH_BYTES):
        keys, counts = np.unique(_batch_to_symbols(batch)[0], return_counts=True)
        yield pa.record_batch({"key": keys, "n": counts})


def _packed(numbers: np.ndarray) -> bytes:
    """Compress 64-bit values with zstd, splitting them into byte planes first so that small values compress well."""
    return pa.compress(
        numbers.ravel().view(np.uint8).reshape(-1, 8).T.copy(), "zstd", asbytes=True
    )


def _unpack_matrix(data: bytes, height: int, width: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data, 8 * height * width, "zstd"), np.uint8
    )
    return byte_planes.reshape(8, -1).T.copy().view(np.int64).reshape(height, width)


def _bloom_positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's byte index in the Bloom filter and the mask of its two bits within that byte."""
    bit_selectors = (keys >> 32).astype(np.uint8)
    return keys & (FILTER_BLOCKS * BLOCK_SLOTS // 8 - 1), 1 << (
        bit_selectors & 7
    ) | 1 << (bit_selectors >> 5)


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter over the keys of `df`. A key with any bit unset is definitely absent."""

    def partition_by_block(batches: Batches) -> Batches:
        for batch in batches:
            byte_indices, masks = _bloom_positions(batch["key"].to_numpy())
            updates = np.sort((byte_indices << 8 | masks).astype(np.uint32))
            blocks, starts = np.unique(
                (updates >> 8) // (BLOCK_SLOTS // 8), return_index=True
            )
            yield pa.record_batch(
                {
                    "block": blocks.astype(int),
                    "marks": to_binary_array(updates, np.append(starts, len(updates))),
                }
            )

    def build_block(parcels: pa.Table) -> pa.Table:
        updates, _ = flatten(parcels["marks"].combine_chunks(), np.uint32)
        bitmap = np.zeros(BLOCK_SLOTS // 8, np.uint8)
        np.bitwise_or.at(bitmap, (updates >> 8) % len(bitmap), updates.astype(np.uint8))
        return pa.table({"block": parcels["block"][:1], "bits": [bitmap.tobytes()]})

    blocks = (
        df.select("key")
        .mapInArrow(partition_by_block, "block bigint, marks binary")
        .groupBy("block")
    )
    bloom_filter = np.zeros((FILTER_BLOCKS, BLOCK_SLOTS // 8), np.uint8)
    for row in (
        blocks.applyInArrow(build_block, "block bigint, bits binary")
        .toArrow()
        .to_pylist()
    ):
        bloom_filter[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bloom_filter.ravel()


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    byte_indices, masks = _bloom_positions(keys)
    return bloom_filter[byte_indices] & masks == masks


def _count_frequent_ngrams(
    texts: DataFrame,
    prev_level: DataFrame,
    depth: int,
    top_symbols: np.ndarray,
    n_buckets: int,
    min_count: int,
) -> DataFrame:
    """Return n, key, context and suffix for each n-gram of `depth` + 1 symbols seen at least `min_count` times.

    An n-gram cannot be more frequent than its context or suffix, so only those with both in `prev_level` are counted.
    Partial counts are shuffled as one payload per batch and key bucket, with `top_symbols` dictionary-encoded by rank.
    """
    bloom_filter = _build_bloom_filter(prev_level)

    def pack_partial_counts(
        symbols: np.ndarray, offsets: np.ndarray, rank_index: pd.Index
    ) -> Batches:
        is_frequent = _might_contain(bloom_filter, _rolling_keys(symbols, depth - 1))
        ends = np.flatnonzero(
            is_frequent & np.roll(is_frequent, 1) & (places(offsets) >= depth)
        )
        if not len(ends):
            return
        keys, ends, counts = _count_keys(_rolling_keys(symbols, depth)[ends], ends)
        buckets, bucket_offsets = np.unique(
            _assign_buckets(keys, n_buckets), return_index=True
        )
        bucket_offsets, codes = np.append(
            bucket_offsets, len(keys)
        ), rank_index.get_indexer(symbols)
        np.copyto(codes, symbols, where=codes < 0)
        partials = (
            np.vstack(
                [_extract_ngrams(codes, ends[start:stop], depth), counts[start:stop]]
            )
            for start, stop in pairwise(bucket_offsets)
        )
        yield pa.record_batch(
            {
                "bucket": buckets,
                "width": np.diff(bucket_offsets),
                "parcel": list(map(_packed, partials)),
            }
        )

    def count_partition(batches: Batches) -> Batches:
        rank_index = pd.Index(top_symbols)
        for batch in split_batches(batches, n_bytes=COUNT_BATCH_BYTES):
            yield from pack_partial_counts(*_batch_to_symbols(batch), rank_index)

    def merge_partial_counts(bucket: pa.Table) -> pa.Table:
        payloads = zip(bucket["parcel"].to_pylist(), bucket["width"].to_pylist())
        partials = np.hstack(
            [_unpack_matrix(payload, depth + 2, width) for payload, width in payloads]
        )
        for codes in partials[:-1]:
            is_rank = (codes >= 0) & (codes < len(top_symbols))
            codes[is_rank] = top_symbols[codes[is_rank]]
        order, run_starts = _sort_into_runs(string_keys(partials[:-1]))
        counts = np.add.reduceat(partials[-1, order], run_starts)
        ngrams = partials[:-1, order[run_starts[counts >= min_count]]]
        keys = {
            "key": string_keys(ngrams),
            "context": string_keys(ngrams[:-1]),
            "suffix": string_keys(ngrams[1:]),
        }
        return pa.table({"n": counts[counts >= min_count], **keys})

    partial_counts = texts.mapInArrow(
        count_partition, "bucket bigint, width bigint, parcel binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_partial_counts, "n bigint, key bigint, context bigint, suffix bigint"
    )


def _sort_into_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and the start of each run of equal keys in that order."""
    order = np.argsort(keys)
    return order, np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))


def _count_keys(
    keys: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, a representative position from `ends` for each, and their counts."""
    order, run_starts = _sort_into_runs(keys)
    return (
        keys[order[run_starts]],
        ends[order[run_starts]],
        np.diff(run_starts, append=len(keys)),
    )


def _prune_and_smooth_level(
    ngrams: DataFrame, prev_level: DataFrame, config: TreeConfig
) -> DataFrame:
    """Compute each n-gram's smoothed probability (`chance`) and `backoff`, which is null if its context is pruned."""
    df = ngrams.join(
        prev_level.selectExpr("key AS suffix", "chance AS inherited"), "suffix"
    )
    df = with_column_exprs(
        df.join(prev_level.selectExpr("key AS context", "n AS total"), "context"),
        n_listed="count(*) OVER (PARTITION BY context)",
        n_other="total - sum(n) OVER (PARTITION BY context)",
        inherited_other="greatest(1 - sum(inherited) OVER (PARTITION BY context), 1e-12)",
        listed_divergence="sum(n * ln(n / (total * inherited))) OVER (PARTITION BY context)",
    )
    divergence = "listed_divergence + n_other * ln(greatest(n_other, 1) / (total * inherited_other))"
    is_retained = f"{divergence} > {config.penalty}D * n_listed"
    backoff_mass = f"({config.discount}D * n_listed + {config.prior}D)"
    total_mass = f"(total + {config.prior}D)"
    probability = f"if({is_retained}, (n - {config.discount}D + {backoff_mass} * inherited) / {total_mass}, inherited) AS chance"
    backoff = f"if({is_retained}, (n_other / inherited_other + {backoff_mass}) / {total_mass}, NULL) AS backoff"
    return df.selectExpr(
        "key", "n", "context", "total", "inherited", probability, backoff
    )


def _materialize_with_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files immediately instead of at a later garbage collection."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return stored(df, label)


def train(docs: DataFrame, config: TreeConfig = TreeConfig()) -> LanguageModel:
    """Train a model on all rows of `docs`, including duplicates. With empty input, every token has probability 1."""
    texts = select_id_and_text(docs).select("text")
    symbol_counts = summarize(
        texts.mapInArrow(_count_symbols, "key bigint, n bigint"), ["key"], "sum(n) AS n"
    )
    symbols = _materialize_with_cleanup(symbol_counts, "vocabulary")
    tokens = symbols.where(f"key <> {START}")
    n_tokens, n_distinct = tokens.selectExpr("coalesce(sum(n), 0)", "count(*)").first()

    top_symbols = (
        symbols.orderBy(symbols.n.desc())
        .limit(RANKED_SYMBOLS)
        .toArrow()["key"]
        .to_numpy()
    )
    frequent_symbols = symbols.where(f"n >= {config.min_count}")
    level = with_column_exprs(
        frequent_symbols,
        chance=f"(n + {ROOT_SMOOTHING}D) / {_root_denominator(n_tokens, n_distinct)}D",
    )
    tree_rows = with_column_exprs(
        tokens,
        base_score=f"log10(1 + n / {ROOT_SMOOTHING}D)",
        lift="double(NULL)",
        backoff="double(NULL)",
    )
    for depth in range(1, config.max_context + 1):
        ngrams = _count_frequent_ngrams(
            texts,
            level,
            depth,
            top_symbols,
            n_tokens // BUCKET_TOKENS + 1,
            config.min_count,
        )
        level = _materialize_with_cleanup(
            _prune_and_smooth_level(ngrams, level, config), "level"
        )
        retained = level.where("backoff IS NOT NULL")
        lifts = retained.selectExpr(
            "key", "n", "log10(chance / (backoff * inherited)) AS lift"
        )
        backoffs = retained.selectExpr(
            "context AS key", "total AS n", "log10(backoff) AS backoff"
        )
        tree_rows = tree_rows.unionByName(lifts, allowMissingColumns=True).unionByName(
            backoffs, allowMissingColumns=True
        )
    agg_exprs = (
        f"max({name}) AS {name}" for name in ("n", "base_score", "lift", "backoff")
    )
    tree = _materialize_with_cleanup(
        summarize(tree_rows, ["key"], "count(base_score) AS n_known", *agg_exprs),
        "tree",
    )
    return LanguageModel(tree, config.max_context, n_tokens, n_distinct)


def _delta_encode(numbers: np.ndarray) -> bytes:
    """Delta-encode and compress rows of 64-bit integers. Ascending rows produce small deltas."""
    return _packed(np.diff(numbers, prepend=0))


def _delta_decode(data: bytes, height: int, width: int) -> np.ndarray:
    return _unpack_matrix(data, height, width).cumsum(axis=1)


def _index_entries(entries: pa.Table) -> tuple[pd.Index, list[np.ndarray]]:
    """Return a key index for `entries` and its `TERMS` columns, each with a trailing zero for missing keys."""
    return pd.Index(entries["key"].to_numpy()), [
        np.append(entries[name].to_numpy(), 0.0) for name in TERMS
    ]


def _build_lookup_requests(
    batch: pa.RecordBatch,
    sums: np.ndarray,
    keys: np.ndarray,
    users: np.ndarray,
    n_buckets: int,
) -> Batches:
    """Yield a batch state row, then one request per bucket, in order, with its distinct `keys`. `keys` must be sorted.

    Only the batch state (the `ledger` column) holds per-document data: the doc_ids and their null mask, the partial
    `sums`, each key's occurrence count, and the document index of each occurrence (`users`). All rows share a batch id
    (the `origin` column), which is a hash of the batch's position and content.
    """
    doc_ids = batch["doc_id"]
    docs = np.stack(
        [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    keys, key_counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    state = {
        "n_docs": len(doc_ids),
        "docs": _delta_encode(docs),
        "sums": _packed(sums),
        "n_keys": len(keys),
        "times": _packed(key_counts),
        "users": _packed(users.astype(np.int64)),
    }
    batch_id = np.uint64(
        xxh64_intdigest(keys, xxh64_intdigest(docs, batch["row"][0].as_py()))
    ).astype(np.int64)
    state_row = {
        "origin": batch_id,
        "bucket": _assign_buckets(batch_id, n_buckets),
        "ledger": state,
        "keys": b"",
    }
    yield pa.RecordBatch.from_pylist([state_row], LOOKUP_REQUEST_SCHEMA)
    buckets = _assign_buckets(keys, n_buckets)
    starts = np.flatnonzero(np.diff(buckets, prepend=n_buckets) != 0)
    payloads = to_binary_array(keys, np.append(starts, len(keys)))
    yield pa.record_batch(
        [
            np.full(len(starts), batch_id),
            buckets[starts],
            pa.nulls(len(starts), BATCH_STATE_TYPE),
            payloads,
        ],
        LOOKUP_REQUEST_SCHEMA,
    )


def _score_head_and_request_lookups(
    texts: DataFrame,
    head: pa.Table,
    bloom_filter: np.ndarray,
    max_context: int,
    n_buckets: int,
) -> DataFrame:
    """Compute each batch's partial `SUMS` from `head`, and emit lookup requests for other n-grams the tree may hold."""

    def score_head(
        batch: pa.RecordBatch,
        key_index: pd.Index,
        low_bits_filter: np.ndarray,
        terms: list[np.ndarray],
    ) -> tuple[np.ndarray, ...]:
        sums = []
        lookup_keys = []
        lookup_docs = []
        doc_offset = 0
        for chunk in split_batches([batch], n_bytes=SPLIT_BATCH_BYTES):
            symbols, offsets = _batch_to_symbols(chunk)
            positions = places(offsets)
            doc_indices = parent_indices(offsets)
            sums.append(
                np.vstack([np.diff(offsets) - 1, np.zeros((len(TERMS), len(chunk)))])
            )
            for depth in range(max_context + 1):
                keys = _rolling_keys(symbols, depth)
                needs_lookup = positions >= depth
                idx = np.flatnonzero(
                    needs_lookup & low_bits_filter[keys & (HEAD_ENDINGS - 1)]
                )
                entry_indices, candidate_docs = (
                    key_index.get_indexer(keys[idx]),
                    doc_indices[idx],
                )
                sums[-1][1:] += [
                    np.bincount(candidate_docs, term[entry_indices], len(chunk))
                    for term in terms
                ]
                needs_lookup[idx] = entry_indices < 0
                idx = np.flatnonzero(needs_lookup)
                idx = idx[_might_contain(bloom_filter, keys[idx])]
                lookup_keys.append(keys[idx])
                lookup_docs.append((doc_offset + doc_indices[idx]).astype(np.int32))
            doc_offset += len(chunk)
        order = np.argsort(lookup_keys := np.concatenate(lookup_keys))
        return np.hstack(sums), lookup_keys[order], np.concatenate(lookup_docs)[order]

    def score_partition(batches: Batches) -> Batches:
        key_index, terms = _index_entries(head)
        # Most longer n-grams are not in the head. Prefiltering on a key's low bits is faster than an index lookup.
        low_bits_filter = np.zeros(HEAD_ENDINGS, bool)
        low_bits_filter[key_index.to_numpy() & (HEAD_ENDINGS - 1)] = True
        for batch in split_batches(batches, n_bytes=COUNT_BATCH_BYTES):
            yield from _build_lookup_requests(
                batch, *score_head(batch, key_index, low_bits_filter, terms), n_buckets
            )

    return with_column_exprs(texts, row="monotonically_increasing_id()").mapInArrow(
        score_partition, from_arrow_schema(LOOKUP_REQUEST_SCHEMA)
    )


def _resolve_lookup_requests(questions: pa.Table, entries: pa.Table) -> pa.Table:
    """Resolve one bucket's lookup requests, replacing each key with its `TERMS` from that bucket's tree `entries`.

    Leading zero terms are omitted, and `sizes` records how many remain: all of them for a word, only the gain for a
    longer n-gram, and none for a key missing from the tree. Batch state is passed through unchanged.
    """
    key_index, columns = _index_entries(entries)
    terms, responses = np.column_stack(columns), []
    term_mask = np.logical_or.accumulate(terms != 0, axis=1)
    n_terms = term_mask.sum(axis=1, dtype=np.uint8)
    for batch in split_batches(questions.to_batches(), "keys", SPLIT_BATCH_BYTES):
        keys, offsets = flatten(batch["keys"], np.int64)
        idx = key_index.get_indexer(keys)
        sizes = n_terms[idx]
        values = terms.take(idx, axis=0).compress(term_mask.take(idx, axis=0).ravel())
        payloads = [
            to_binary_array(sizes, offsets),
            to_binary_array(values, sizes_to_offsets(sizes)[offsets]),
        ]
        responses.append(
            pa.record_batch(
                [batch["origin"], batch["bucket"], batch["ledger"], *payloads],
                LOOKUP_RESPONSE_SCHEMA,
            )
        )
    return pa.Table.from_batches(responses, LOOKUP_RESPONSE_SCHEMA)


def _sum_by_document(parcels: pa.Table) -> pa.Table:
    """Merge a batch's state with the lookup responses from all buckets into one row of `SUMS` per document."""
    parcels = parcels.sort_by("bucket")
    sizes, _ = flatten(parcels["sizes"].combine_chunks())
    terms, _ = flatten(parcels["terms"].combine_chunks(), np.float64)
    states = parcels["ledger"].drop_null().to_pylist()
    if [state["n_keys"] for state in states] != [len(sizes)]:
        raise RuntimeError(
            "A repeated task read other documents than at first. Store them before they are scored."
        )
    (state,) = states
    doc_ids, is_null = _delta_decode(state["docs"], 2, state["n_docs"])
    sums = _unpack_matrix(state["sums"], len(SUMS), len(doc_ids)).view(np.float64)
    (key_counts,) = _unpack_matrix(state["times"], 1, len(sizes))
    (doc_indices,) = _unpack_matrix(state["users"], 1, key_counts.sum())
    sizes, ends = sizes.repeat(key_counts), sizes_to_offsets(sizes)[1:].repeat(
        key_counts
    )
    for from_end in range(1, len(TERMS) + 1):
        idx = np.flatnonzero(sizes >= from_end)
        sums[-from_end] += np.bincount(
            doc_indices[idx], terms[ends[idx] - from_end], len(doc_ids)
        )
    return pa.table([pa.array(doc_ids, mask=is_null > 0), *sums], ["doc_id", *SUMS])


def score(
    docs: DataFrame, model: LanguageModel, broadcast_threshold: float = 1e-6
) -> DataFrame:
    """Return each document's doc_id, n_tokens, n_known (tokens seen in training) and two log10 probabilities.

    `base_score` uses only the root (a unigram model), while `score` uses the full tree. A null or empty text is scored
    as a single end token. Rows with the same doc_id, including null, are treated as duplicates and averaged into one
    row. Long texts are not truncated. Other columns are ignored, and empty input produces empty output.

    N-grams whose count exceeds `broadcast_threshold`, as a fraction of the training tokens, are broadcast so that they
    cannot skew the join that looks up the rest. The threshold does not affect the scores. The join is on key buckets,
    with keys and terms packed into binary payloads, since one row per n-gram would be several times larger than the
    texts. Responses are per n-gram and carry no document data, so their size does not depend on the bucket count.

    Scores are computed eagerly and materialized in passes over equal subsets of the documents, so that only one
    subset's shuffle data is on disk at a time.
    """
    tree = with_column_exprs(
        model.tree,
        base_score="coalesce(base_score, 0)",
        gain="coalesce(lift, 0) + coalesce(backoff, 0)",
    )
    is_frequent = f"n > {math.ceil(broadcast_threshold * model.n_tokens)}"
    head, tail = tree.where(is_frequent).select("key", *TERMS).toArrow(), tree.where(
        f"NOT ({is_frequent})"
    )
    texts = select_id_and_text(docs)
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text) + 8), 0)").first()
    n_buckets = (
        max(n_bytes // BUCKET_TEXT_BYTES, model.tree.count() // BUCKET_TREE_ROWS) + 1
    )
    head, bloom_filter = head.combine_chunks(), _build_bloom_filter(tail)
    entries = tail.selectExpr(
        f"shiftright(shiftright(key, 32) * {n_buckets}, 32) AS bucket", "key", *TERMS
    )
    n_passes = min(SCORING_PASSES, n_buckets)

    def run_scoring_pass(pass_index: int) -> DataFrame:
        subset = texts.where(f"pmod(xxhash64(doc_id), {n_passes}) = {pass_index}")
        requests = _score_head_and_request_lookups(
            subset, head, bloom_filter, model.max_context, n_buckets
        )
        buckets = requests.groupBy("bucket").cogroup(entries.groupBy("bucket"))
        responses = buckets.applyInArrow(
            _resolve_lookup_requests, from_arrow_schema(LOOKUP_RESPONSE_SCHEMA)
        )
        batches = responses.repartition(n_buckets, "origin").groupBy("origin")
        return _materialize_with_cleanup(
            batches.applyInArrow(
                _sum_by_document, f"doc_id bigint, {' double, '.join(SUMS)} double"
            ),
            "sums",
        )

    sums = reduce(DataFrame.union, map(run_scoring_pass, range(n_passes)))
    unknown_log_prob = math.log10(
        ROOT_SMOOTHING / _root_denominator(model.n_tokens, model.n_distinct)
    )
    base_score = f"sum(n_tokens) * {unknown_log_prob}D + sum(base_score)"
    return summarize(
        with_column_exprs(sums, n_tokens="nullif(n_tokens, 0)"),
        ["doc_id"],
        "bigint(sum(n_tokens)) DIV count(n_tokens) AS n_tokens",
        "bigint(sum(n_known)) DIV count(n_tokens) AS n_known",
        f"({base_score}) / count(n_tokens) AS base_score",
        f"({base_score} + sum(gain)) / count(n_tokens) AS score",
    )

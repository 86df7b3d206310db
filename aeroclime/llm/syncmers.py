"""Document fingerprinting with closed syncmers (Edgar, 2021), implemented in pure Spark SQL.

A k-mer (k consecutive UTF-8 bytes) is an anchor if its first or last s-mer has the minimum hash. Selection depends only
on the k-mer itself, so a passage has the same anchors at any offset. Consecutive anchors are at most k - s bytes apart.

A fingerprint stores every anchor of a text with its position, so its size grows with the text. Fingerprints are
compared on both anchor hashes and positions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from aeroclime.functions.text import identifier
from aeroclime.llm.relations import TEXT
from aeroclime.operators.frames import summarize

# An entry is a long, serialized as 16 hex digits: the anchor's hash followed by its position in the padded text.
POSITION_BITS = 32
# Positions never use this bit, so comparisons use it to flag entries from the second text.
SIDE_BIT = POSITION_BITS - 1


@dataclass(frozen=True)
class SyncmerScheme:
    """K-mer and s-mer sizes in bytes. The expected anchor density is 2 / (k - s + 1)."""

    k: int = 20
    s: int = 9


def _bind_values(body: str, **bindings: str) -> str:
    """Wrap `body` in let-style `bindings`, in order, so each is evaluated once even if a lambda references it."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _pad_text(text: str, scheme: SyncmerScheme) -> str:
    padding = f"X'{'00' * (scheme.k - 1)}'"
    return f"concat({padding}, binary({text}), {padding})"


def _anchor_starts(scheme: SyncmerScheme) -> str:
    """Build a SQL expression for the 1-based start positions of the anchors in `_bytes`."""
    k, s = scheme.k, scheme.s
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k.")
    smers = [
        "_smers[_at]",
        *(f"_smers[_at + {offset}]" for offset in range(1, k - s + 1)),
    ]

    def is_minimum(candidate: str, *others: str) -> str:
        # Nest the conditions so that most k-mers short-circuit after a few s-mers.
        return reduce(
            lambda acc, condition: f"{condition} AND ({acc})",
            (f"{candidate} <= {other}" for other in others),
        )

    is_closed = f"({is_minimum(*smers)}) OR ({is_minimum(*reversed(smers))})"
    hashes = f"transform(sequence(0, length(_bytes) - {s - 1}), _at -> hash(substring(_bytes, _at, {s})))"
    return _bind_values(
        f"filter(sequence(1, length(_bytes) - {k - 1}), _at -> {is_closed})",
        _smers=hashes,
    )


def extract_anchors(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    scheme: SyncmerScheme = SyncmerScheme(),
) -> DataFrame:
    """Return one row per anchor in `text`, with the `keys`, its 0-based byte `position` and its k-mer hash, `anchor`.

    Texts are padded with k - 1 zero bytes at both ends, so even an empty text has an anchor and every byte is covered
    by one. Anchors that start in the leading padding have a negative position.
    """
    k = scheme.k
    key_columns = [identifier(key) for key in keys]
    padded = docs.selectExpr(*key_columns, f"{_pad_text(TEXT, scheme)} AS _bytes")
    anchors = padded.selectExpr("*", f"explode({_anchor_starts(scheme)}) AS _at")
    return anchors.selectExpr(
        *key_columns,
        f"_at - {k} AS position",
        f"xxhash64(substring(_bytes, _at, {k})) AS anchor",
    )


def entries(text: str = TEXT, scheme: SyncmerScheme = SyncmerScheme()) -> str:
    """Build a SQL expression for the sorted anchor entries of a non-null text."""
    anchor_hash = f"shiftrightunsigned(xxhash64(substring(_bytes, _at, {scheme.k})), {POSITION_BITS + 1})"
    entries_expr = f"transform({_anchor_starts(scheme)}, _at -> shiftleft({anchor_hash}, {POSITION_BITS}) + _at)"
    return f"sort_array({_bind_values(entries_expr, _bytes=_pad_text(text, scheme))})"


def encode_fingerprint(entries_expr: str) -> str:
    """Build a SQL expression that serializes an array of `entries` as a comma-separated hex fingerprint."""
    return f"lower(array_join(transform({entries_expr}, entry -> lpad(hex(entry), 16, '0')), ','))"


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    scheme: SyncmerScheme = SyncmerScheme(),
) -> DataFrame:
    """Return each document's `keys` and `fingerprint`. Equal texts have equal fingerprints; null is treated as empty.

    Rows with equal keys, including null keys, are merged into one document. Long texts are not truncated, and a
    repeated anchor is kept at each of its positions. Other columns are ignored, and empty input produces empty output.
    """
    key_columns = [identifier(key) for key in keys]
    doc_entries = docs.selectExpr(*key_columns, f"{entries(TEXT, scheme)} AS _entries")
    merged_entries = "sort_array(array_distinct(flatten(collect_set(_entries))))"
    return summarize(
        doc_entries, key_columns, f"{encode_fingerprint(merged_entries)} AS fingerprint"
    )


def entry_similarity(left: str, right: str, shift_tolerance: int = 256) -> str:
    """Build a SQL expression for the similarity of two arrays of `entries`, from 0 to 1.

    This is a position-aware Jaccard similarity: the number of matching anchors divided by the size of the union.
    Occurrences of a repeated anchor are paired in order. A shared anchor's shift is the difference between its
    positions in the two texts. It matches if that shift is within `shift_tolerance` bytes of zero or of another shared
    anchor's shift: anchors in a moved passage shift together, whereas a common phrase shared by chance has an isolated
    shift. A passage of k + 2 (k - s) bytes has at least two anchors, so it matches however far it moves.
    """
    merged = f"sort_array(concat({left}, transform({right}, entry -> entry + {1 << SIDE_BIT}L)))"
    # A run holds all occurrences of one anchor in one text. A shared anchor has two adjacent runs.
    matches_previous = "shiftright(get(_merged, at), {0}) <=> shiftright(get(_merged, at - 1), {0})".format
    run_offsets = (
        f"filter(sequence(0, size(_merged)), at -> NOT ({matches_previous(SIDE_BIT)}))"
    )
    pair_indices = "sequence(0, least(at - _runs[run - 1], _runs[run + 1] - at) - 1)"
    pair_shifts = f"transform({pair_indices}, i -> _merged[at + i] - _merged[_runs[run - 1] + i] - {1 << SIDE_BIT}L)"
    shifts = f"sort_array(flatten(transform(_runs, (at, run) -> if({matches_previous(POSITION_BITS)}, {pair_shifts}, array()))))"
    min_distance = (
        "least(abs(shift), shift - get(_shifts, i - 1), get(_shifts, i + 1) - shift)"
    )
    similarity = f"size(filter(_shifts, (shift, i) -> {min_distance} <= {shift_tolerance})) / (size(_merged) - size(_shifts))"
    return _bind_values(similarity, _merged=merged, _runs=run_offsets, _shifts=shifts)


def fingerprint_similarity(left: str, right: str, shift_tolerance: int = 256) -> str:
    """Build a SQL expression that parses two fingerprints and computes their `entry_similarity`."""
    parse_entries = "transform(array_remove(split({}, ','), ''), digits -> bigint(conv(digits, 16, 10)))".format
    return entry_similarity(parse_entries(left), parse_entries(right), shift_tolerance)

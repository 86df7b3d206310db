"""Deobfuscate words that use look-alike characters, inserted separators or repeated letters.

Obfuscation is modelled as a noisy channel. Each suspect span is expanded into a lattice of candidate decodings, each
with its channel log-probability. The Viterbi algorithm finds the most likely path under the channel model and a
character 4-gram model trained on the corpus. All other text is unambiguous and is skipped.

Doubled letters and gaps between letters are usually legitimate spelling. These spans are also decoded, but the channel
model favours the original text, and they are replaced only if the character model scores the result as plausible words.
"""

import math
import re
import string
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aeroclime.llm.arrays import (
    Batches,
    sizes_to_offsets,
    flatten,
    places,
    split_batches,
)
from aeroclime.llm.relations import select_id_and_text
from aeroclime.operators.frames import summarize

# Cyrillic (first row) and Greek (second row) homoglyphs of Latin letters.
FOREIGN_LOOK_ALIKES = {
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "α": "a",
    "ε": "e",
    "ι": "i",
    "κ": "k",
    "ν": "v",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "u",
}
# Leetspeak substitutions: each digit or symbol maps to the letters it commonly replaces.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
} | FOREIGN_LOOK_ALIKES
# The soft hyphen and zero-width characters, which split a word without being rendered.
INVISIBLE = "\xad\u200b\u200c\u200d\u2060\ufeff"
SEPARATORS = f"{INVISIBLE} ._*/~-"
MAX_GAP_WIDTH = 3

# Channel model log-probabilities.
LOOK_ALIKE, SYMBOL_MEANT = -0.7, -3.0
STRETCHED, DOUBLED = -0.7, -5.0
SPACING_ADDED, SPACING_MEANT = -0.1, -3.0
WORD_SPLIT_LOG_PROB = -5.0

LETTER = "a-zß-ɏ"
STAND_IN = "0-9@$" + "".join(FOREIGN_LOOK_ALIKES)
GLYPH = LETTER + STAND_IN
_INNER_CHAR_PATTERN = f"[!+|{INVISIBLE}]"
_DOUBLES, _TRIPLES = (
    "|".join(letter * times for letter in string.ascii_lowercase) for times in (2, 3)
)
_OBFUSCATION_PATTERN = f"[{LETTER}][{STAND_IN}]|[{STAND_IN}][{LETTER}]|[{GLYPH}]{_INNER_CHAR_PATTERN}[{GLYPH}]|{_TRIPLES}|(?:{_DOUBLES}){{3}}"
# Gaps within a spaced-out word all have the same width, so a wider gap ends the word.
_GAP_PATTERN = "|".join(
    f"(?:[{SEPARATORS}]{{{width}}}[{GLYPH}]){{2,}}"
    for width in range(1, MAX_GAP_WIDTH + 1)
)
_SPACED_OUT_PATTERN = f"(?:^|[^{GLYPH}])[{GLYPH}](?:{_GAP_PATTERN})(?:$|[^{GLYPH}])"
SUSPECT_SPAN_PATTERN = f"{_SPACED_OUT_PATTERN}|[!+|]?[{GLYPH}]*(?:{_OBFUSCATION_PATTERN}|[!+|][{LETTER}])(?:{_INNER_CHAR_PATTERN}?[{GLYPH}])*"
MARK = "\x00"
# Contraction suffixes, as in "isn't" or "we'll", must not be merged with the next word.
CONTRACTION = re.compile(r"['’](?<=\w.)\w{1,2}\b")

# Model alphabet: a word boundary, a to z, one symbol for all digits and one for all non-ASCII characters.
BOUNDARY = 0
DIGIT = 27
NON_ASCII = 28
CONTINUATION = 31
SYMBOL_BITS, ORDER = 5, 4
N_SYMBOLS = 1 << SYMBOL_BITS
N_GRAMS = 1 << SYMBOL_BITS * ORDER
CONTEXT_MASK = N_GRAMS // N_SYMBOLS - 1
UNIFORM_LOG_PROB = -math.log(N_SYMBOLS)
CACHED_SPANS, CACHED_SPAN_LENGTH = 100_000, 64


def _build_symbol_table() -> bytes:
    table = bytearray([BOUNDARY] * 0x80 + [CONTINUATION] * 0x40 + [NON_ASCII] * 0x40)
    table[ord("0") : ord("9") + 1] = [DIGIT] * 10
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1] = range(1, 27)
    return bytes(table)


BYTE_TO_SYMBOL = _build_symbol_table()
# Symbol lookup by code point for Latin text. Higher code points are clipped to the last entry.
LATIN_SYMBOLS = np.array(
    [
        *BYTE_TO_SYMBOL[:0x80],
        *(NON_ASCII if code >= ord("ß") else BOUNDARY for code in range(0x80, 0x250)),
        BOUNDARY,
    ],
    np.uint8,
)


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(N_GRAMS, np.int64)
    for batch in split_batches(batches):
        data, _ = flatten(
            pc.binary_join_element_wise("  ", batch["text"].cast(pa.string()), "", " ")
        )
        symbols = np.frombuffer(
            data.tobytes().translate(BYTE_TO_SYMBOL, bytes(range(0x80, 0xC0))), np.uint8
        )
        ngrams = symbols[: len(symbols) - ORDER + 1].astype(np.int32)
        for step in range(1, ORDER):
            ngrams <<= SYMBOL_BITS
            ngrams |= symbols[step : step + len(ngrams)]
        counts += np.bincount(ngrams, minlength=N_GRAMS)
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"gram": seen, "n": counts[seen]})


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character 4-gram model on all texts, with Witten-Bell smoothing.

    Returns the log-probability of each symbol given the previous three in the same word. The table has a fixed size of
    2^20 entries, which also bounds the data collected to the driver.
    """
    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(_count_ngrams, "gram bigint, n bigint")
    )
    totals = summarize(partial_counts, ["gram"], "sum(n) AS n").toArrow()
    counts = np.zeros((N_SYMBOLS,) * ORDER)
    counts.flat[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    # Reset the context at word boundaries and exclude empty words.
    after_boundary = counts[:, :, BOUNDARY].sum(axis=(0, 1))
    after_first = counts[:, BOUNDARY].sum(axis=0)
    counts[:, BOUNDARY] = counts[:, :, BOUNDARY] = 0
    counts[BOUNDARY, BOUNDARY] = after_first
    counts[BOUNDARY, BOUNDARY, BOUNDARY] = [0, *after_boundary[1:]]
    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for n_backoffs in reversed(range(ORDER)):
        order_counts = counts.sum(axis=tuple(range(n_backoffs)))
        backoff_weight = np.count_nonzero(order_counts, axis=-1, keepdims=True) + 1
        probs = (order_counts + backoff_weight * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + backoff_weight
        )
    return np.log(probs).astype(np.float32).ravel()


def build_lattice(span: str, is_plain: bool = False) -> list[list[tuple[str, float]]]:
    """Return the candidate decodings and their channel log-probabilities for each run of identical characters."""
    keep_log_prob, drop_log_prob = (
        (0.0, WORD_SPLIT_LOG_PROB) if is_plain else (SPACING_MEANT, SPACING_ADDED)
    )
    runs = [(character, len(list(run))) for character, run in groupby(span)]
    # A single doubled letter is normal spelling; treat the span as elongated if most of its letters repeat.
    doubled_log_prob = (
        STRETCHED if sum(n > 1 for _, n in runs) > max(2, len(runs) / 2) else DOUBLED
    )
    lattice = []
    for index, (character, n) in enumerate(runs):
        if character in SEPARATORS and 0 < index < len(runs) - 1:
            lattice.append([(character * n, keep_log_prob), ("", drop_log_prob)])
            continue
        is_letter = character.isalpha() and character not in LOOK_ALIKES
        letters = [(character, 0.0)] if is_letter else []
        letters += [(letter, LOOK_ALIKE) for letter in LOOK_ALIKES.get(character, "")]
        repeats = (
            [(n, 0.0), (2, STRETCHED), (1, STRETCHED)]
            if n > 2
            else [(n, 0.0), (1, doubled_log_prob)][:n]
        )
        candidates = [
            (letter * times, log_prob + repeat_log_prob)
            for letter, log_prob in letters
            for times, repeat_log_prob in repeats
        ]
        lattice.append(
            candidates if is_letter else [(character * n, SYMBOL_MEANT), *candidates]
        )
    return lattice


def _encode_context(symbols: list[np.ndarray]) -> np.ndarray:
    """Pack three symbols into an integer context, dropping the first if the second is a word boundary."""
    first, second, third = (symbol.astype(np.int32) for symbol in symbols)
    return (first * (second != BOUNDARY) << SYMBOL_BITS | second) << SYMBOL_BITS | third


class Deobfuscator:
    """Deobfuscates text using a model from `train_character_model`."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.log_chances = memoryview(model)
        self.cache: dict[tuple[str, bool], str] = {}

    def advance(self, context: int, text: str) -> tuple[int, float]:
        """Consume `text` and return the updated context and the log-probability of `text` under the model."""
        log_prob = 0.0
        for character in text:
            symbol = BYTE_TO_SYMBOL[ord(character)] if character < "\x80" else NON_ASCII
            if ngram := context << SYMBOL_BITS | symbol:
                log_prob += self.log_chances[ngram]
                context = ngram & CONTEXT_MASK if symbol else BOUNDARY
        return context, log_prob

    def decode(self, span: str, is_plain: bool = False) -> str:
        """Return the most likely decoding of a span using Viterbi search, keeping only the best path per context."""
        states = {BOUNDARY: (0.0, None)}
        for candidates in build_lattice(span, is_plain):
            next_states = {}
            for context, (score, path) in states.items():
                for candidate, channel_score in candidates:
                    next_context, model_score = self.advance(context, candidate)
                    if (
                        next_context not in next_states
                        or score + channel_score + model_score
                        > next_states[next_context][0]
                    ):
                        next_states[next_context] = (
                            score + channel_score + model_score,
                            (path, candidate),
                        )
            states = next_states
        path = states[
            max(
                states,
                key=lambda context: states[context][0] + self.advance(context, " ")[1],
            )
        ][1]
        parts = []
        while path:
            path, candidate = path
            parts.append(candidate)
        return "".join(reversed(parts))

    def _read(self, span: str, is_plain: bool) -> str:
        decoded = self.decode(span, is_plain)
        if is_plain and decoded != span:
            # Shortening a foreign word always raises its score, so the result must also beat a uniform baseline.
            return (
                decoded
                if self.advance(BOUNDARY, f"{decoded} ")[1]
                > (len(decoded) + 1) * UNIFORM_LOG_PROB
                else span
            )
        return decoded

    def _cached(self, span: str, is_plain: bool = False) -> str:
        if len(span) > CACHED_SPAN_LENGTH:
            return self._read(span, is_plain)
        if (key := (span, is_plain)) not in self.cache:
            if len(self.cache) >= CACHED_SPANS:
                self.cache.clear()
            self.cache[key] = self._read(span, is_plain)
        return self.cache[key]

    def _continuing(self, context: np.ndarray, symbols: list[np.ndarray]) -> np.ndarray:
        """Return the log-probability of `symbols` given each context, up to and including the first word boundary."""
        log_probs = np.zeros(len(context), np.float32)
        is_active = np.ones(len(context), bool)
        for symbol in symbols:
            ngram = context << SYMBOL_BITS | symbol
            log_probs += self.model[ngram] * is_active
            context = ngram & CONTEXT_MASK
            is_active = is_active & (symbol != BOUNDARY)
        return log_probs

    def _splits_word(
        self, symbols: np.ndarray, positions: np.ndarray, gaps: np.ndarray
    ) -> np.ndarray:
        """Flag the gaps whose removal improves the score, with neighbouring gaps either kept or removed.

        `positions` locates the non-separator characters; `gaps` indexes into it at the letter before each gap.
        """
        compacted = symbols[positions]
        before_gap = positions[gaps]
        after_gap = positions[gaps + 1]
        left_contexts = [
            _encode_context(
                [view.take(indices - lag, mode="clip") for lag in (2, 1, 0)]
            )
            for view, indices in ((symbols, before_gap), (compacted, gaps))
        ]
        right_symbols = [
            [view.take(indices + step, mode="clip") for step in (0, 1, 2)]
            for view, indices in ((symbols, after_gap), (compacted, gaps + 1))
        ]
        new_word_scores = [
            self._continuing(np.zeros(len(gaps), np.int32), right)
            for right in right_symbols
        ]
        is_split = np.zeros(len(gaps), bool)
        for left, (right, new_word_score) in product(
            left_contexts, zip(right_symbols, new_word_scores)
        ):
            is_split |= (
                self._continuing(left, right) + WORD_SPLIT_LOG_PROB
                > self.model[left << SYMBOL_BITS] + new_word_score
            )
        return is_split

    def _plain_spans(self, text: str) -> np.ndarray:
        """Return start and end offsets of words with a doubled letter, an inner separator or a likely spurious space."""
        masked = CONTRACTION.sub(lambda match: "'" * len(match[0]), text)
        code_points = np.frombuffer(masked.encode("utf-32-le"), np.uint32)
        symbols = LATIN_SYMBOLS.take(code_points, mode="clip")
        # Include every non-separator character so that removing gaps never merges words across other punctuation.
        positions = np.flatnonzero(
            ~np.isin(code_points, [*map(ord, SEPARATORS)], kind="sort")
        )
        is_letter = ((symbols != BOUNDARY) & (symbols != DIGIT))[positions]
        gap_widths = np.diff(positions) - 1
        is_letter_pair = is_letter[:-1] & is_letter[1:]
        gaps = np.flatnonzero(
            is_letter_pair & (gap_widths > 0) & (gap_widths <= MAX_GAP_WIDTH)
        )
        n_spaces = np.cumsum(code_points == ord(" "), dtype=np.int32)
        is_inner = n_spaces[positions[gaps]] == n_spaces[positions[gaps + 1]]
        suspect_gaps = gaps[is_inner | self._splits_word(symbols, positions, gaps)]
        is_same_word = is_letter_pair & (gap_widths == 0)
        doubled = np.flatnonzero(is_same_word & (np.diff(code_points[positions]) == 0))
        is_same_word[suspect_gaps] = True
        word_ends = np.flatnonzero(~is_same_word)
        suspect_words = np.unique(
            np.searchsorted(word_ends, np.concatenate([suspect_gaps, doubled]))
        )
        return np.column_stack(
            [
                positions[word_ends[suspect_words - 1] + 1],
                positions[word_ends[suspect_words]] + 1,
            ]
        )

    def _restore_plain(self, texts: pa.Array) -> pa.Array:
        text = MARK.join(["", *texts.to_pylist(), ""])
        parts = []
        cursor = 0
        for start, end in self._plain_spans(text).tolist():
            if (decoded := self._cached(span := text[start:end], True)) != span:
                parts += [text[cursor:start], decoded]
                cursor = end
        return pa.array("".join([*parts, text[cursor:]]).split(MARK)[1:-1], pa.string())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode every suspect span. NUL characters are replaced with spaces."""
        lowercased = pc.replace_substring(
            pc.utf8_lower(texts.cast(pa.string())), MARK, " "
        )
        parts = pc.split_pattern(
            pc.replace_substring_regex(
                lowercased, SUSPECT_SPAN_PATTERN, rf"{MARK}\0{MARK}"
            ),
            MARK,
        )
        offsets = sizes_to_offsets(parts.value_lengths().to_numpy())
        is_suspect = pa.array(places(offsets) % 2 == 1)
        decoded = pa.array(
            map(self._cached, parts.flatten().filter(is_suspect).to_pylist()),
            pa.string(),
        )
        restored_parts = pc.replace_with_mask(parts.flatten(), is_suspect, decoded)
        return self._restore_plain(
            pc.binary_join(pa.LargeListArray.from_arrays(offsets, restored_parts), "")
        )


def restore(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Return the doc_id and deobfuscated, lowercased text of every document."""

    def restore_batches(batches: Batches) -> Batches:
        deobfuscator = Deobfuscator(model)
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": deobfuscator.restore(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(
        restore_batches, "doc_id bigint, text string"
    )

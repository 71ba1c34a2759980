"""Normalise text to templates in which numbers, names and units are typed placeholders."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerlake.llm.characters import (
    DIGIT,
    LOWER,
    SPACE,
    UPPER,
    CharacterBatch,
    runs,
    mix_bits,
)

# Token types. Every type except WORD is a template slot.
WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, area, volume, mass, time, money and physics. Plurals ending in "s" also match.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    acre hectare milliliter millilitre liter litre gallon pint quart cup
    milligram gram kilogram ton tonne ounce pound
    second minute hour day week month year
    cent dollar euro rupee yen percent degree watt volt joule newton calorie
""".split()
IRREGULAR_UNITS = {"inches": "inch", "feet": "foot"}

# Unit abbreviations, recognised only directly after a number.
UNIT_SYMBOLS = """
    mm cm m km ft yd mi ml l gal mg g kg oz lb lbs ms s sec min h hr hrs mph kph usd eur gbp kw kwh
""".split()

# Signs recognised as units before or after a numeral.
UNIT_SIGNS = "$€£¥₹%°"

# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, Han,
# Han compatibility ideographs, half-width kana, and the supplementary Han planes.
UNSPACED_RANGES = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3005, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x34000),
]
CHARACTERS_PER_WORD = 2

UNIT_FORMS = {
    form: unit for unit in UNIT_WORDS for form in (unit, f"{unit}s")
} | IRREGULAR_UNITS


@dataclass(frozen=True)
class Tokens:
    """The tokens of ``n_texts`` texts, each with its text index, span, type and value hash."""

    n_texts: int
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    types: np.ndarray
    values: np.ndarray
    opens_sentence: np.ndarray
    is_unspaced: np.ndarray

    def text_bounds(self) -> np.ndarray:
        """Return the index of each text's first token, followed by the total token count."""
        return np.searchsorted(self.texts, np.arange(self.n_texts + 1))

    def word_counts(self) -> np.ndarray:
        """Estimate the number of words in each text."""
        weights = np.where(self.is_unspaced, 1 / CHARACTERS_PER_WORD, 1)
        return np.bincount(self.texts, weights, self.n_texts)

    def template(self) -> np.ndarray:
        """Return one hash per token, based on the value for words and only the type for slots."""
        return np.where(
            self.types == WORD, self.values, mix_bits(self.types.astype(np.uint64))
        )


class Canonicaliser:
    """Tokenizes texts, ignoring case, spacing and punctuation."""

    def __init__(self):
        units = UNIT_FORMS | {sign: sign for sign in UNIT_SIGNS}
        self._listed = pd.Index(_hash_words([*NUMBER_WORDS, *units, *UNIT_SYMBOLS]))
        self._values = _hash_words([*NUMBER_WORDS, *units.values(), *UNIT_SYMBOLS])
        sizes = len(NUMBER_WORDS), len(units), len(UNIT_SYMBOLS)
        self._types = np.repeat([NUMBER, UNIT, UNIT], sizes)
        self._needs_number = np.repeat([False, False, True], sizes)

    def read(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the literal tokens and the tokens with typed slots.

        Any capitalised word is treated as a name, since sentence-initial words are ambiguous.
        Names or number words joined by a single space or hyphen are merged into one slot.
        """
        characters = CharacterBatch(texts)
        is_unspaced = _is_unspaced_letter(characters)
        starts, ends = _token_spans(characters, is_unspaced)
        text_indices = characters.text_at[starts]
        values = characters.hashes(starts, ends)
        text_offsets = characters.text_starts[text_indices]
        literal_types = np.full(len(starts), WORD, np.int8)
        is_sentence_start = np.zeros(len(starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(starts, np.append(0, characters.sentence_ends()))
        ] = True
        spans = starts - text_offsets, ends - text_offsets
        literal_tokens = Tokens(
            len(texts),
            text_indices,
            *spans,
            literal_types,
            values,
            is_sentence_start[:-1],
            is_unspaced[starts],
        )

        first_kinds = characters.kinds[starts]
        last_kinds = characters.kinds[ends - 1]
        types = literal_types.copy()
        values = values.copy()
        types[
            (first_kinds == UPPER) & ((last_kinds == LOWER) | (ends - starts == 1))
        ] = NAME
        types[first_kinds == DIGIT] = NUMBER
        self._mark_listed(types, values, text_indices)

        is_joined = np.isin(characters.points[ends[:-1]], (ord(" "), ord("-")))
        is_joined &= (starts[1:] == ends[:-1] + 1) & (types[1:] == types[:-1])
        is_joined &= (types[1:] == NAME) | (types[1:] == NUMBER) & (
            first_kinds[1:] != DIGIT
        )
        return literal_tokens, _merge_tokens(
            replace(literal_tokens, types=types, values=values), is_joined
        )

    def _mark_listed(
        self, types: np.ndarray, values: np.ndarray, text_indices: np.ndarray
    ) -> None:
        entries = self._listed.get_indexer(values)
        matches = np.flatnonzero(entries >= 0)
        is_symbol = self._needs_number[entries[matches]]
        words = matches[~is_symbol]
        symbols = matches[is_symbol & (matches > 0)]
        types[words], values[words] = (
            self._types[entries[words]],
            self._values[entries[words]],
        )
        follows_number = (types[symbols - 1] == NUMBER) & (
            text_indices[symbols - 1] == text_indices[symbols]
        )
        types[symbols[follows_number]] = UNIT


def _is_unspaced_letter(characters: CharacterBatch) -> np.ndarray:
    mask = (characters.points >= UNSPACED_RANGES[0][0]) & (characters.kinds <= UPPER)
    boundary_indices = np.searchsorted(
        np.ravel(UNSPACED_RANGES), characters.points[mask], side="right"
    )
    mask[mask] = boundary_indices % 2 == 1
    return mask


def _token_spans(
    characters: CharacterBatch, is_unspaced: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find letter runs, single unspaced letters, numerals with their separators, and unit signs."""
    code_points = characters.points
    kinds = characters.kinds
    is_numeral = kinds == DIGIT
    between_digits = np.flatnonzero(is_numeral[:-2] & is_numeral[2:]) + 1
    is_numeral[
        between_digits[
            np.isin(code_points[between_digits], [ord(sep) for sep in ".,:/"])
        ]
    ] = True
    signs = np.flatnonzero(
        np.logical_or.reduce([code_points == ord(sign) for sign in UNIT_SIGNS])
    )
    is_sign = np.zeros(len(code_points), bool)
    for step in (-1, 1):
        neighbours = signs + step * (1 + (kinds[signs + step] == SPACE))
        is_sign[signs] |= kinds[neighbours] == DIGIT
    masks = (kinds <= UPPER) & ~is_unspaced, is_numeral, is_sign
    unspaced_indices = np.flatnonzero(is_unspaced)
    starts, ends = zip(
        *map(runs, masks), (unspaced_indices, unspaced_indices + 1), strict=True
    )
    return np.sort(np.concatenate(starts), stable=True), np.sort(
        np.concatenate(ends), stable=True
    )


def _merge_tokens(tokens: Tokens, is_joined_to_next: np.ndarray) -> Tokens:
    if not len(tokens.values):
        return tokens
    first = np.flatnonzero(np.append(True, ~is_joined_to_next))
    last = np.flatnonzero(np.append(~is_joined_to_next, True))
    values = np.diff(np.cumsum(tokens.values)[last], prepend=np.uint64(0))
    spans = tokens.starts[first], tokens.ends[last]
    flags = tokens.opens_sentence[first], tokens.is_unspaced[first]
    return Tokens(
        tokens.n_texts, tokens.texts[first], *spans, tokens.types[first], values, *flags
    )


def _hash_words(words: list[str]) -> np.ndarray:
    characters = CharacterBatch(pa.array(words))
    starts = characters.text_starts
    return characters.hashes(starts, starts + characters.lengths - 1)

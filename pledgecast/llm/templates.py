"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pledgecast.llm.batches import to_list_array, lengths_to_offsets
from pledgecast.llm.words import (
    SEPARATOR,
    Words,
    to_code_points,
    letters_and_digits,
    generate_odd_multipliers,
    mix64,
    window_hashes,
)


class Slot(IntEnum):
    """A word's slot type. Pronouns get a placeholder because they change along with names."""

    LITERAL = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4


# Case-insensitive English vocabulary for each slot type. `LITERAL` lists sentence starters that are not names.
SLOT_WORDS = {
    Slot.LITERAL: """
        after also although an and answer as at because before but by calculate can did does during each every
        finally find for from given has how if in is it last later meanwhile next now of on problem question since
        so suppose that the then there this to today was what when where which while who why with yesterday
    """,
    Slot.NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
        million billion dozen
    """,
    Slot.UNIT: """
        mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
        kilometre kilometres inch inches ft foot feet yard yards mile miles acre acres hectare hectares
        mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
        ml milliliter milliliters liter liters litre litres cup cups pint pints quart quarts gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen rupee rupees percent degree degrees celsius fahrenheit mph
    """,
    Slot.PRONOUN: "he she him her his hers himself herself",
}
# A window made up almost entirely of placeholders would match any numeric table or list of names.
MIN_LITERAL_WORDS = 3
# Characters that join two words into one value, as in Mary Ann, twenty-five, 3/4 and 9:30.
JOINERS = " -/:"


@cache
def _build_slot_lookup() -> tuple[pa.Array, np.ndarray]:
    """Return the hashes and slot types of `SLOT_WORDS`, with a trailing `LITERAL` type for unlisted words."""
    words = Words.of(pa.array(list(SLOT_WORDS.values())), letters_and_digits())
    return pa.array(words.hashes), np.repeat(
        [*SLOT_WORDS, Slot.LITERAL], [*words.counts, 1]
    ).astype(np.int8)


def _is_digit(code_points: np.ndarray) -> np.ndarray:
    return code_points - np.uint32(ord("0")) < 10


@dataclass(frozen=True)
class Templates:
    """The words in a batch of texts, lowercased and stripped of punctuation, with their slot types.

    `continues` flags words that belong to the same name, number or unit as the previous word.
    """

    words: Words
    slots: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Templates:
        """Split texts into words and assign each word a slot type.

        Words that start with a digit are numbers, and capitalised words not in `SLOT_WORDS` are names.
        This misclassifies many sentence-initial words as names, but does so consistently across texts.
        """
        code_points, text_offsets = to_code_points(texts)
        symbols = letters_and_digits().take(code_points)
        after_digit = np.flatnonzero(_is_digit(code_points[:-2])) + 1
        is_digit_separator = np.isin(
            code_points[after_digit], [ord("."), ord(",")]
        ) & _is_digit(code_points[after_digit + 1])
        symbols[after_digit[is_digit_separator]] = code_points[
            after_digit[is_digit_separator]
        ]
        words = Words.from_symbols(symbols, text_offsets)

        vocab_hashes, vocab_slots = _build_slot_lookup()
        vocab_indices = (
            pc.index_in(pa.array(words.hashes), value_set=vocab_hashes)
            .fill_null(-1)
            .to_numpy()
        )
        slots = vocab_slots[vocab_indices]
        first_pos = words.starts
        second_pos = words.starts + 1
        is_capitalised = (symbols[first_pos] != code_points[first_pos]) & (
            symbols[second_pos] == code_points[second_pos]
        )
        slots[is_capitalised & (vocab_indices < 0)] = Slot.NAME
        slots[_is_digit(code_points[first_pos])] = Slot.NUMBER

        candidates = (
            np.flatnonzero((slots[1:] == slots[:-1]) & (slots[1:] != Slot.LITERAL)) + 1
        )
        separator_pos = first_pos[candidates] - 1
        is_joined = np.isin(code_points[separator_pos], list(map(ord, JOINERS))) & (
            symbols[separator_pos - 1] != SEPARATOR
        )
        continues = np.zeros(len(slots), bool)
        continues[candidates] = (
            is_joined
            & (slots[candidates] != Slot.PRONOUN)
            & ~np.isin(candidates, words.offsets)
        )
        return cls(words, slots, continues)

    def readings(self) -> tuple[TokenisedTexts, TokenisedTexts]:
        """Return the verbatim and templated tokenisations. In the latter, a multi-word value is one placeholder."""
        hashes = self.words.hashes
        offsets = self.words.offsets
        verbatim = TokenisedTexts(
            hashes,
            np.zeros_like(self.slots),
            np.arange(len(hashes) + 1),
            offsets,
            is_verbatim=True,
        )

        starts = np.flatnonzero(~self.continues)
        continuations = np.flatnonzero(self.continues)
        values = hashes[starts]
        token_indices = np.searchsorted(starts, continuations) - 1
        np.add.at(
            values,
            token_indices,
            mix64(
                hashes[continuations]
                + (continuations - starts[token_indices]).astype(np.uint64)
            ),
        )
        bounds = np.append(starts, len(hashes))
        return verbatim, TokenisedTexts(
            values,
            self.slots[starts],
            bounds,
            np.searchsorted(starts, offsets),
            is_verbatim=False,
        )


@dataclass(frozen=True)
class TokenisedTexts:
    """A batch of tokenised texts, where each token is a word or a slot value.

    Token `i` spans words `bounds[i]` to `bounds[i + 1]`, and text `i` spans tokens `offsets[i]`
    to `offsets[i + 1]`.
    """

    values: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    is_verbatim: bool

    def hashed_windows(self, width: int) -> np.ndarray:
        """Hash the sliding window starting at each token, substituting placeholders for slot values."""
        placeholders = generate_odd_multipliers(len(Slot), seed=4).take(self.slots)
        return window_hashes(np.where(self.slots, placeholders, self.values), width)

    def describe(
        self, starts: np.ndarray, hashes: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Return the word span, slot values and slot types of the window at each token index in `starts`.

        Drops windows that extend past the end of their text, and template windows with no slots or
        too few literal words.
        """
        text_indices = np.searchsorted(self.offsets, starts, side="right") - 1
        token_indices = starts[:, None] + np.arange(width)
        slots = self.slots.take(token_indices, mode="clip")
        is_slot = slots != Slot.LITERAL
        n_slots = is_slot.sum(axis=1)
        is_informative = self.is_verbatim | (
            (n_slots > 0) & (width - n_slots >= MIN_LITERAL_WORDS)
        )
        values = self.values.take(token_indices[is_slot], mode="clip").view(np.int64)
        windows = {
            "owner": text_indices,
            "window": hashes[starts].view(np.int64),
            "position": starts - self.offsets[text_indices],
            "first_word": self.bounds[starts] - self.bounds[self.offsets[text_indices]],
            "n_words": self.bounds.take(starts + width, mode="clip")
            - self.bounds[starts],
            "values": to_list_array(values, lengths_to_offsets(n_slots)),
            "slots": to_list_array(slots[is_slot], lengths_to_offsets(n_slots)),
        }
        return pa.record_batch(windows).filter(
            is_informative & (starts + width <= self.offsets[text_indices + 1])
        )

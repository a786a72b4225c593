"""Normalise texts to canonical templates by replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from launchodds.llm.words import DIGIT, WordSplitter, character_table, mix64

WORD, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, currency, etc. UNIT_NOUNS take a regular plural; UNIT_FORMS lists the rest.
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare milligram gram
    kilogram ton tonne ounce pound milliliter millilitre liter litre pint quart gallon cup second minute hour day week
    month year cent dollar euro rupee peso degree calorie watt volt joule byte megabyte gigabyte
"""
UNIT_FORMS = "inch inches foot feet mm cm km ft mg kg lb lbs oz ml mph kph sec min hr hrs yen usd eur percent"
# Stop words that must not be tagged as names when capitalised at the start of a sentence.
COMMON_WORDS = """
    a an the this that these those each every all some any both no not there here it its he his she her they their we
    our you your my what which who whose when where why how if then so and but or for to of in on at by with from as
    after before during while since because is are was were do does did has have had can could will would should
    find compute calculate solve let suppose given assume consider question answer
"""

_NUMBER_SEPARATORS = [ord(char) for char in ".,-/ "]
_NAME_SEPARATORS = [ord(char) for char in "- "]


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts: hashed ``values``, types in ``slots`` (``WORD`` for plain words), and positions."""

    values: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first token, followed by the total number of tokens."""
        return np.searchsorted(self.starts, self.origins)

    @property
    def canonical(self) -> np.ndarray:
        """The token hashes, with each slot replaced by the placeholder for its type."""
        return np.where(
            self.slots == WORD,
            self.values,
            mix64(np.arange(4, dtype=np.uint64))[self.slots],
        )


class Templater:
    """Tags words with slot types.

    Digits and number words are numbers, listed units are units, and any other capitalised word not in ``COMMON_WORDS``
    is a name. Adjacent numbers ("1,250.5") or names ("Mary Ann") are merged into one slot.
    """

    def __init__(self):
        self.splitter = WordSplitter(digits_apart=True)
        self.is_upper = character_table(r"\p{Lu}")
        self.is_lower = character_table(r"\p{Ll}")
        units = (
            " ".join(f"{noun} {noun}s" for noun in UNIT_NOUNS.split())
            + " "
            + UNIT_FORMS
        )
        lexicon = self.splitter.words(pa.array([COMMON_WORDS, NUMBER_WORDS, units]))
        order = np.argsort(lexicon.hashes)
        self.listed = lexicon.hashes[order]
        self.listed_slots = np.repeat(
            np.int8([WORD, NUMBER, UNIT]), np.diff(lexicon.offsets)
        )[order]

    def views(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the literal tokens, which are case-insensitive, and the template tokens, which use case to tag names."""
        words = self.splitter.words(texts)
        characters = words.characters
        starts = words.starts
        ends = words.ends
        slots = np.zeros(len(starts), np.int8)
        literal = Tokens(words.hashes, slots.copy(), starts, ends, words.origins)

        slots[
            self.is_upper[characters[starts]] & self.is_lower[characters[starts + 1]]
        ] = NAME
        slots[words.kinds == DIGIT] = NUMBER
        lexicon_idx = np.searchsorted(self.listed, words.hashes) % len(self.listed)
        slots = np.where(
            self.listed[lexicon_idx] == words.hashes,
            self.listed_slots[lexicon_idx],
            slots,
        )

        merge_idx = (
            np.flatnonzero(
                (slots[1:] != WORD)
                & (slots[1:] == slots[:-1])
                & (starts[1:] == ends[:-1] + 1)
            )
            + 1
        )
        separator = characters[starts[merge_idx] - 1]
        slot = slots[merge_idx]
        can_merge = ((slot == NUMBER) & np.isin(separator, _NUMBER_SEPARATORS)) | (
            (slot == NAME) & np.isin(separator, _NAME_SEPARATORS)
        )
        merge_idx = merge_idx[can_merge]
        hashes = words.hashes.copy()
        hashes[merge_idx] = mix64(hashes[merge_idx] - hashes[merge_idx - 1] + 1)
        first_idx = np.delete(np.arange(len(starts)), merge_idx)
        values = np.add.reduceat(hashes, first_idx)
        return literal, Tokens(
            values,
            slots[first_idx],
            starts[first_idx],
            np.delete(ends, merge_idx - 1),
            words.origins,
        )

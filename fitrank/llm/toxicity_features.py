"""Dense features for toxicity classification. Each distinct word in a block is processed once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitrank.llm import arrays

STEM_LENGTH = 5

# A lexicon word targets the reader if a second-person pronoun is at most this many words away.
MAX_PRONOUN_DISTANCE = 3

# Second-person pronouns and possessives of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're you've you'll you'd u ur
    du dich dir dein deine deinen deinem deiner euch euer eure
    tu toi ton ta tes vous votre vos
    tú tus tuyo tuya usted ustedes vosotros vosotras
""".split()

# Leetspeak digits and symbols, and the letters they map to.
LEETSPEAK_SUBSTITUTIONS = "013457@$!", "oieastasi"

FEATURES = (
    *(
        f"{tier}_{form}_{metric}"
        for tier in ("sure", "likely")
        for form in ("word", "stem")
        for metric in ("density", "count")
    ),
    "aimed_density",
    "second_person_density",
    "shouted_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(*map(str.encode, LEETSPEAK_SUBSTITUTIONS)), np.uint8
)
_STRIP_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("@$"))) + "¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*#]+\pL|^(\pL[-._*]){2,}\pL$"


@dataclass(frozen=True)
class Lexicon:
    """Toxic words and stems (written as `stupi*`), in the confidence tiers `sure` and `likely`."""

    sure: tuple[str, ...] = ()
    likely: tuple[str, ...] = ()


class EncodedWords:
    """Dictionary-encoded words of a block of texts."""

    def __init__(self, texts: pa.Array):
        words, self.offsets = arrays.split_words(texts)
        dict_encoded = pc.dictionary_encode(words)
        self.places = dict_encoded.indices.to_numpy()
        self.spellings = dict_encoded.dictionary
        self.cores = pc.utf8_trim(self.spellings, _STRIP_PUNCTUATION)
        self.disguised = pc.match_substring_regex(self.cores, _OBFUSCATION_PATTERN)
        lowercased = pc.utf8_lower(self.cores)
        self.plain = pc.replace_with_mask(
            lowercased, self.disguised, _deobfuscate(lowercased.filter(self.disguised))
        )
        prefixes = pc.utf8_slice_codeunits(self.plain, 0, STEM_LENGTH)
        self.stems = pc.binary_join_element_wise(prefixes, "*", "")

    def terms(self) -> pa.ListArray:
        """Return the distinct words and stems of each text as (`term`, `weight`) structs.

        The weight is 1 + floor(log2(n)), where n is the smaller of the term's distinct left and
        right neighbour counts. Repeating a line or a word therefore adds almost no weight.
        """
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self.plain, self.stems]))
        term_ids = dict_encoded.indices.to_numpy().reshape(2, -1)[:, self.places]
        text_ids = arrays.offsets_to_parent_indices(self.offsets).astype(np.int64)
        pairs, pair_ids = np.unique(
            (text_ids << 32 | term_ids).ravel(), return_inverse=True
        )

        def count_distinct_neighbours(step: int) -> np.ndarray:
            bounds = self.offsets[text_ids], self.offsets[text_ids + 1] - 1
            neighbour_ids = term_ids[
                0, np.clip(np.arange(len(text_ids)) + step, *bounds)
            ]
            sorted_keys = np.sort(pair_ids << 32 | np.tile(neighbour_ids, 2))
            return np.bincount(sorted_keys[np.diff(sorted_keys, prepend=-1) > 0] >> 32)

        _, weights = np.frexp(
            np.minimum(count_distinct_neighbours(-1), count_distinct_neighbours(1))
        )
        term_strings = dict_encoded.dictionary.take(pairs.astype(np.int32))
        weighted_terms = pa.StructArray.from_arrays(
            [term_strings, pa.array(weights)], ["term", "weight"]
        )
        return arrays.build_list_array(
            np.searchsorted(pairs >> 32, np.arange(len(self.offsets))), weighted_terms
        )

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return a row of `FEATURES` for each text, all 0 for a text without words.

        Standalone punctuation is excluded from the word count, so it cannot dilute the features.
        """
        lengths = pc.utf8_length(self.cores)
        punctuation_counts = self._per_text(self._positions(pc.equal(lengths, 0)))
        word_counts = np.maximum(np.diff(self.offsets) - punctuation_counts, 1)
        columns, lexicon_matches = [], []
        for tier in (lexicon.sure, lexicon.sure + lexicon.likely):
            for forms in (self.plain, self.stems):
                lexicon_matches.append(
                    self._positions(pc.is_in(forms, pa.array(tier, pa.string())))
                )
                columns += [
                    self._per_text(lexicon_matches[-1]) / word_counts,
                    self._per_text(lexicon_matches[-1]),
                ]
        pronoun_matches = self._positions(
            pc.is_in(self.plain, pa.array(SECOND_PERSON_PRONOUNS))
        )
        rate_matches = (
            self._near(np.unique(np.concatenate(lexicon_matches)), pronoun_matches),
            pronoun_matches,
            self._positions(
                pc.and_(pc.utf8_is_upper(self.cores), pc.greater(lengths, 1))
            ),
            self._positions(pc.ends_with(self.spellings, "!")),
            self._positions(pc.less(lengths, pc.utf8_length(self.spellings))),
            self._positions(self.disguised),
        )
        return np.column_stack(
            [
                *columns,
                *(self._per_text(matches) / word_counts for matches in rate_matches),
            ]
        )

    def _positions(self, dictionary_mask: pa.BooleanArray) -> np.ndarray:
        return np.flatnonzero(
            dictionary_mask.to_numpy(zero_copy_only=False)[self.places]
        )

    def _per_text(self, positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, self.offsets))

    def _near(self, positions: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the positions within `MAX_PRONOUN_DISTANCE` of an anchor in the same text."""
        text_ids = np.searchsorted(self.offsets, positions, "right") - 1
        start = np.maximum(positions - MAX_PRONOUN_DISTANCE, self.offsets[text_ids])
        end = np.minimum(
            positions + MAX_PRONOUN_DISTANCE + 1, self.offsets[text_ids + 1]
        )
        return positions[
            np.searchsorted(anchors, start) < np.searchsorted(anchors, end)
        ]


def _deobfuscate(words: pa.Array) -> pa.Array:
    """Decode leetspeak and remove separators, so `stup1d` and `s.t.u.p.i.d` become `stupid`."""
    decoded_bytes = _DEOBFUSCATION_TABLE[arrays.get_string_bytes(words)]
    decoded_words = arrays.build_string_array(
        arrays.get_offsets(words), decoded_bytes, pa.string()
    )
    return pc.replace_substring_regex(decoded_words, "[-._*#]", "")

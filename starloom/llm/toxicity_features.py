"""Dense features for toxicity scoring. They depend only on the text."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    Words,
    to_list_array,
    sizes_to_offsets,
    mark_duplicate_pairs,
)
from starloom.llm.execution import Columns

# Common English insults. Other words, and other languages, are learned from the labels.
INSULTS = (
    "asshole bastard bitch clown coward creep cretin disgusting dumb dumbass filth fool freak "
    "garbage idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid "
    "trash ugly vile worthless"
).split()
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur du dich dir dein deine euch "
    "tu toi ton ta tes vous votre tú usted ustedes vosotros"
).split()
# Maps leetspeak characters to the letters they replace.
LEETSPEAK_MAP = dict(zip("01!34@5$7", "oiieaasst"))
# Minimum log-likelihood ratios for a learned term to count as weak, moderate and strong evidence.
EVIDENCE_THRESHOLDS = (4.0, 8.0, 16.0)

_STEM_LENGTHS = (4, 5, 6)
_CONTEXT_WINDOW_WORDS = 5
_OBFUSCATION_PATTERN = rf"\pL[{re.escape(''.join(LEETSPEAK_MAP))}*_.]+\pL"


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems. `evidence[t, f]` is the evidence for term t with fold f held out.

    The last column uses all labels.
    """

    terms: pa.Array
    evidence: np.ndarray

    def weigh(self, terms: pa.Array, words: Words, folds: np.ndarray) -> np.ndarray:
        """Look up the evidence for each word, given one term per vocabulary entry."""
        term_indices = (
            pc.index_in(terms, self.terms.cast(terms.type))
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        weights = np.zeros(len(term_indices))
        matched = np.flatnonzero(term_indices >= 0)
        weights[matched] = self.evidence[
            term_indices[matched], folds[words.owner[matched]]
        ]
        return weights


def distinct_terms(batch: pa.RecordBatch) -> Columns:
    """Return each text's distinct candidate lexicon `terms`: normalized words and their stems."""
    words = Words.of(batch["text"])
    forms = _build_word_forms(_normalize_words(words.vocabulary))
    encoded = pa.concat_arrays(list(forms.values())).dictionary_encode()
    term_ids = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
        .T[words.ids]
        .ravel()
    )
    doc_indices = np.repeat(words.owner, len(forms))[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    is_first = ~mark_duplicate_pairs(doc_indices, term_ids)
    sizes = np.bincount(doc_indices[is_first], minlength=len(batch))
    return {"terms": to_list_array(encoded.dictionary.take(term_ids[is_first]), sizes)}


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Return feature arrays by name, with one value per text. All features are 0 for empty text."""
    words = Words.of(texts)
    raw = words.vocabulary
    normalized = _normalize_words(words.vocabulary)

    def map_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[words.ids]

    def compute_rate(word_values: np.ndarray) -> np.ndarray:
        return words.total(word_values) / np.maximum(words.counts, 1)

    is_insult = map_to_words(pc.is_in(normalized, pa.array(INSULTS, normalized.type)))
    features = {"insult_density": compute_rate(is_insult)}
    max_evidence = is_insult * EVIDENCE_THRESHOLDS[-1]
    for name, terms in _build_word_forms(normalized).items():
        weights = lexicon.weigh(terms, words, folds)
        # Each density includes the more specific forms, so one tree split works for all languages.
        max_evidence = np.maximum(max_evidence, weights)
        features |= {
            f"{name}_density_{threshold:g}": compute_rate(max_evidence >= threshold)
            for threshold in EVIDENCE_THRESHOLDS
        }

    is_hit = max_evidence >= EVIDENCE_THRESHOLDS[1]
    is_second_person = map_to_words(
        pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS, normalized.type))
    )
    is_obfuscated = map_to_words(pc.match_substring_regex(raw, _OBFUSCATION_PATTERN))
    return features | {
        "second_person_density": compute_rate(is_second_person),
        "addressed_hit_density": compute_rate(
            is_hit & _is_near_marked_word(words, is_second_person)
        ),
        "capitals_rate": compute_rate(
            map_to_words(pc.utf8_is_upper(raw))
            & (map_to_words(pc.utf8_length(raw)) > 1)
        ),
        "exclamation_rate": compute_rate(map_to_words(pc.count_substring(raw, "!"))),
        "question_rate": compute_rate(map_to_words(pc.count_substring(raw, "?"))),
        "punctuation_rate": compute_rate(~map_to_words(pc.utf8_is_alnum(raw))),
        "obfuscation_rate": compute_rate(is_obfuscated),
        "obfuscated_hit_density": compute_rate(is_hit & is_obfuscated),
    }


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and inner separators, and decode leetspeak."""
    lowered = pc.utf8_lower(words)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(has_non_alpha), r"[^\pL\pN\pM]+$", ""
    )
    cleaned = pc.replace_substring_regex(cleaned, r"^[^\pL\pN$@]+|[*_.-]", "")
    for leet_char, letter in LEETSPEAK_MAP.items():
        cleaned = pc.replace_substring(cleaned, leet_char, letter)
    return pc.replace_with_mask(lowered, has_non_alpha, cleaned)


def _build_word_forms(words: pa.Array) -> dict[str, pa.Array]:
    """Return the words, then their stems by decreasing length. Stems longer than the word are null."""
    forms = {"word": words}
    lengths = pc.utf8_length(words)
    for length in sorted(_STEM_LENGTHS, reverse=True):
        stems = pc.utf8_replace_slice(words, length, np.iinfo(np.int32).max, "*")
        forms[f"stem{length}"] = pc.if_else(
            pc.greater_equal(lengths, length), stems, None
        )
    return forms


def _is_near_marked_word(words: Words, is_marked: np.ndarray) -> np.ndarray:
    """Return whether each word's context window contains a marked word from the same text."""
    positions = np.arange(len(is_marked))
    doc_offsets = sizes_to_offsets(words.counts)
    prefix_sums = sizes_to_offsets(is_marked)
    window_starts = np.maximum(
        positions - _CONTEXT_WINDOW_WORDS, doc_offsets[words.owner]
    )
    window_ends = np.minimum(
        positions + _CONTEXT_WINDOW_WORDS + 1, doc_offsets[words.owner + 1]
    )
    return prefix_sums[window_ends] > prefix_sums[window_starts]

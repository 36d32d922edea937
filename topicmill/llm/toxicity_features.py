"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import re
import struct
from collections.abc import Collection, Mapping
from functools import lru_cache

import numpy as np

from topicmill.llm.characters import IS_UPPERCASE, IS_LETTER, to_code_points

# Common insults and swear words in English, German, French and Spanish. Training adds corpus-specific terms.
INSULTS = frozenset(
    """asshole bastard bitch bullshit clown cretin disgusting dumb dumbass fool freak fuck fucking idiot idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag shit slut stupid trash ugly useless whore worthless
    abschaum arschloch blöd depp dumm dummkopf erbärmlich scheiße trottel versager vollidiot widerlich
    abruti connard connasse crétin débile imbécile merde minable ordure salaud salope
    asqueroso basura cabrón estúpida estúpido gilipollas idiota imbécil inútil mierda pendejo""".split()
)
# Second-person pronouns of the same languages.
SECOND_PERSON = frozenset(
    """you your you're yours yourself yourselves u ur du dich dir dein deine euch
    tu toi ton vous votre tú usted ustedes vosotros eres""".split()
)
# Maps digits and symbols to the letters they replace in obfuscated words.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

# Prefixes of these lengths are used as stems, to match a word's inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "~"
# Learned terms are counted in tiers, with these weights as lower bounds.
WEIGHT_TIERS = (0.0, 1.0, 2.0)
PROXIMITY_WINDOW_WORDS = 4
# Added to the word count in density denominators, so that one word can't give a very short text an extreme
# value. The damped density behaves like a count in short texts, but doesn't grow with length in long ones.
DENSITY_SMOOTHING_WORDS = {"density": 20, "damped_density": 200}

FEATURES = (
    "log_words",
    *(
        f"{kind}_{measure}"
        for kind in ("insult", "weak", "medium", "strong", "evidence")
        for measure in DENSITY_SMOOTHING_WORDS
    ),
    "second_person_density",
    "addressed_share",
    "address_proximity",
    "capital_share",
    "exclamation_rate",
    "punctuation_run_rate",
    "obfuscation_rate",
)

_WORD_CORE = re.compile(r"(?:[$@](?=[^\W\d_]))?[^\W_](?:.*[^\W_])?")
_TRIPLED_CHAR = re.compile(r"(.)\1\1")
_ELONGATED_LETTER = re.compile(r"([^\W\d_])\1{2,}")
_SPELLED_OUT = re.compile(r"(?:\w[._-]){2,}\w")
_PUNCTUATION_RUN = re.compile(r"[!?][!?]")
_PROFILE_STRUCT = struct.Struct("<5f")


def normalize_token(token: str, insults: Collection[str]) -> tuple[str, bool]:
    """Strip outer punctuation from a lower-case token and deobfuscate it. Return ``(word, was_obfuscated)``.

    Handles obfuscations such as ``1d10t``, ``i.d.i.o.t``, ``idiooot`` and ``id*ot``.
    """
    stripped = token.rstrip(".,")
    if stripped.isalpha() and not _TRIPLED_CHAR.search(stripped):
        return stripped, False
    core_match = _WORD_CORE.search(token)
    word = original = core_match[0] if core_match else ""
    if _SPELLED_OUT.fullmatch(word):
        word = word[::2]
    if any(map(str.isalpha, word)):
        word = word.translate(LEETSPEAK_TABLE)
    doubled = _ELONGATED_LETTER.sub(r"\1\1", word)
    word = doubled if doubled in insults else _ELONGATED_LETTER.sub(r"\1", word)
    if "*" in word:
        matches = (
            term
            for term in insults
            if len(term) == len(word) and all(a in ("*", b) for a, b in zip(word, term))
        )
        return min(matches, default=word), True
    return word, word != original


def get_lexicon_terms(word: str) -> list[str]:
    """Return the lexicon terms that a word can match: the word itself and its stems."""
    return [word] + [
        word[:length] + STEM_MARK for length in STEM_LENGTHS if length <= len(word)
    ]


class FeatureExtractor:
    """Computes the :data:`FEATURES` of texts, given fixed ``insults`` and a learned ``lexicon`` of weighted terms."""

    def __init__(self, insults: Collection[str], lexicon: Mapping[str, float]):
        prefixes = {term[: STEM_LENGTHS[0]] for term in lexicon}

        @lru_cache(maxsize=2**18)
        def profile_token(token: str) -> bytes:
            word, is_obfuscated = normalize_token(token, insults)
            has_known_prefix = word[: STEM_LENGTHS[0]] in prefixes
            weight = (
                max([lexicon.get(term, 0.0) for term in get_lexicon_terms(word)])
                if has_known_prefix
                else 0.0
            )
            has_punctuation_run = _PUNCTUATION_RUN.search(token) is not None
            return _PROFILE_STRUCT.pack(
                word in insults,
                weight,
                word in SECOND_PERSON,
                has_punctuation_run,
                is_obfuscated,
            )

        self._profile = profile_token

    def read(self, text: str) -> list[float]:
        """Compute the feature vector of a full text."""
        profiles = np.frombuffer(
            b"".join(map(self._profile, text.lower().split())), "<f4"
        )
        is_insult, weights, is_second_person, has_punctuation_run, is_obfuscated = (
            profiles.reshape(-1, 5).T.astype(float)
        )
        smoothed_length = len(weights) + DENSITY_SMOOTHING_WORDS["density"]
        weights = np.maximum(weights, is_insult * (WEIGHT_TIERS[-1] + 1))
        totals = [
            is_insult.sum(),
            *(np.count_nonzero(weights > tier) for tier in WEIGHT_TIERS),
            weights.sum(),
        ]
        distances = _nearest_distances(
            np.flatnonzero(weights > WEIGHT_TIERS[1]), np.flatnonzero(is_second_person)
        )
        code_points = to_code_points(text)
        return [
            np.log1p(len(weights)),
            *(
                total / (len(weights) + smoothing)
                for total in totals
                for smoothing in DENSITY_SMOOTHING_WORDS.values()
            ),
            is_second_person.sum() / smoothed_length,
            np.count_nonzero(distances <= PROXIMITY_WINDOW_WORDS)
            / max(1, len(distances)),
            1 / (1 + distances.min(initial=np.inf)),
            np.count_nonzero(IS_UPPERCASE.take(code_points))
            / max(1, np.count_nonzero(IS_LETTER.take(code_points))),
            text.count("!") / smoothed_length,
            has_punctuation_run.sum() / smoothed_length,
            is_obfuscated.sum() / smoothed_length,
        ]


def _nearest_distances(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the nearest of the sorted targets, or infinity if there are none."""
    padded = np.concatenate([[-np.inf], targets, [np.inf]])
    next_index = np.searchsorted(padded, positions)
    return np.minimum(
        padded[next_index] - positions, positions - padded[next_index - 1]
    )

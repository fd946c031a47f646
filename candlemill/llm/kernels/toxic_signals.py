"""Tokenization, deobfuscation and dense feature extraction for the toxicity model."""

import math
import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from typing import NamedTuple

# Common insults and swear words in English, German, French and Spanish. The rest of the lexicon is learned.
SEED_LEXICON = frozenset(
    "asshole bastard bitch clown cretin crap disgusting dumb fool fuck fucking garbage hate idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum shit stupid trash ugly useless worthless "
    "abschaum arschloch depp dummkopf scheisse scheiße trottel versager vollidiot "
    "abruti connard connasse crétin débile imbécile merde ordure salaud "
    "asqueroso basura cabrón estúpido gilipollas idiota imbécil mierda pendejo".split()
)
# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = frozenset(
    "you your yours yourself yourselves u ur du dich dir dein deine euch euer tu toi ton tes vous votre "
    "tú te tus usted ustedes vosotros".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

EDGE_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”„‘’…–—"
LETTER_RUN_PATTERN = re.compile(r"[^\W\d_]+")
SPELLED_OUT_PATTERN = re.compile(r"(?:[^\W\d_][.\-_*]){2,}[^\W\d_]")
MASKED_WORD_PATTERN = re.compile(r"[^\W\d_][*#%]+[^\W\d_]")

STEM_LENGTHS = range(3, 9)
STRONG_WEIGHT = 0.7
PROXIMITY_WINDOW_WORDS = 5

FEATURES = (
    "seed_hits",
    "seed_density",
    "strong_hits",
    "lexicon_weight",
    "lexicon_density",
    "heaviest_term",
    "second_heaviest_term",
    "second_person_density",
    "second_person_proximity",
    "hits_near_second_person",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)


class TokenizedText(NamedTuple):
    """A text's lowercased words and the number of obfuscated tokens."""

    words: list[str]
    n_disguised: int


def _deobfuscate_token(token: str) -> tuple[list[str], bool]:
    """Return the words in a token that contains non-letters, and whether it was a single obfuscated word."""
    letter_runs = LETTER_RUN_PATTERN.findall(token)
    if SPELLED_OUT_PATTERN.fullmatch(token):
        return ["".join(letter_runs)], True
    if (
        letter_runs
        and (decoded := token.translate(LEETSPEAK_TABLE)).isalpha()
        and not token.endswith("$$")
    ):
        return [decoded], True
    return letter_runs, bool(MASKED_WORD_PATTERN.search(token))


def read(text: str) -> TokenizedText:
    """Tokenize and deobfuscate a text; "1d10t" and "i.d.i.o.t" both become "idiot"."""
    words, n_obfuscated = [], 0
    for token in text.lower().split():
        if token.isalpha() or (token := token.strip(EDGE_PUNCTUATION)).isalpha():
            words.append(token)
        elif token:
            token_words, is_obfuscated = _deobfuscate_token(token)
            words += token_words
            n_obfuscated += is_obfuscated
    return TokenizedText(words, n_obfuscated)


def stems(word: str) -> list[str]:
    """Return the word's wildcard prefix terms, such as ``idi*``, from shortest to longest."""
    return [word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)]


def terms(text: str) -> list[str]:
    """Return a text's distinct words and stems, the candidate terms for lexicon training."""
    words = set(read(text).words)
    return list(words.union(*map(stems, words)))


class Lexicon:
    """Weights from 0 to 1 for learned words and stems. Seed words always have weight 1."""

    def __init__(self, learned_weights: Mapping[str, float]) -> None:
        self._weights = {**learned_weights, **dict.fromkeys(SEED_LEXICON, 1.0)}
        self._beginnings = {term[: STEM_LENGTHS.start] for term in self._weights}

    def weigh(self, words: Iterable[str]) -> dict[str, float]:
        """Map each word that matches the lexicon to the highest weight among its matching terms."""
        candidates = (
            word for word in words if word[: STEM_LENGTHS.start] in self._beginnings
        )
        weights = {
            word: max(self._weights.get(term, 0.0) for term in (word, *stems(word)))
            for word in candidates
        }
        return {word: weight for word, weight in weights.items() if weight}


def family(text: str) -> int:
    """Return the MinHash of a text's three-word shingles, shared by exact duplicates and most near-duplicates."""
    words = text.encode().lower().split()
    return min(
        map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:]))),
        default=zlib.crc32(b" ".join(words)),
    )


def _distance_to_nearest(position: int, sorted_positions: list[int]) -> float:
    index = bisect_left(sorted_positions, position)
    return min(
        (
            abs(position - other)
            for other in sorted_positions[max(0, index - 1) : index + 1]
        ),
        default=math.inf,
    )


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Compute the feature vector of a whole text, in ``FEATURES`` order."""
    words, n_obfuscated = read(text)
    vocab = set(words)
    weights = lexicon.weigh(vocab)
    hit_positions = (
        [i for i, word in enumerate(words) if word in weights] if weights else []
    )
    pronoun_positions = (
        [i for i, word in enumerate(words) if word in SECOND_PERSON_PRONOUNS]
        if vocab & SECOND_PERSON_PRONOUNS
        else []
    )
    distances = [_distance_to_nearest(i, pronoun_positions) for i in hit_positions]
    hit_weights = sorted((weights[words[i]] for i in hit_positions), reverse=True)
    seed_hits = sum(words[i] in SEED_LEXICON for i in hit_positions)
    n_words = max(len(words), 1)
    return [
        seed_hits,
        seed_hits / n_words,
        sum(weight >= STRONG_WEIGHT for weight in hit_weights),
        sum(hit_weights),
        sum(hit_weights) / n_words,
        *[*hit_weights, 0.0, 0.0][:2],
        len(pronoun_positions) / n_words,
        1 / (1 + min(distances, default=math.inf)),
        sum(distance <= PROXIMITY_WINDOW_WORDS for distance in distances),
        sum(map(str.isupper, text.split())) / n_words,
        sum(map(text.count, ".,;:!?")) / n_words,
        text.count("!") / n_words,
        n_obfuscated / n_words,
        math.log1p(len(words)),
    ]

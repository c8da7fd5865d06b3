"""Heuristic labelling functions (voters) for toxicity. Each flags a text or abstains, and none is reliable alone."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cropstar.llm.lookup import HashLookup
from cropstar.llm.terms import STEMS, term_kinds, find_occurrences, word_terms
from cropstar.llm.words import PlainWords, sorted_distinct

# Common abusive words, grouped by category or language.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers clown jerk fool dumbass scum scumbag",
    "contempt": "stupid dumb idiotic brainless pathetic worthless useless disgusting vile filthy trash garbage",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bitch bastard cunt dickhead wanker",
    "german": "arschloch trottel vollidiot dummkopf abschaum versager miststück wichser hurensohn scheiße",
    "french": "connard connasse salaud salope abruti crétin imbécile ordure enculé merde",
    "spanish": "idiota imbécil estúpido gilipollas cabrón pendejo escoria basura puta mierda",
}
# Regular expressions for abusive phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |nothing but )?(?:an? )?(?:little|stupid|ugly|fucking|piece of)\b",
    "dismissal": r"(?i)\b(?:shut (?:the \w+ )?up|go to hell|get lost|(?:screw|fuck) (?:you|off)|nobody likes you)\b",
    "threat": r"(?i)\b(?:(?:will|'ll|gonna|going to) (?:kill|hurt|beat) you|kill yourself|(?:hope you|go) die)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+t?ch|a[*#$]{2}hole)",
}
_MINED_WORD_LISTS = 4
_WORDS_PER_DENSE_HIT = 100


class Voters:
    """Labelling functions based on ``LEXICONS``, ``PATTERNS``, mined terms, and lexicon hit count and density."""

    def __init__(self, mined_terms: np.ndarray):
        lexicons = {name: word_terms(words.split()) for name, words in LEXICONS.items()}
        kinds = term_kinds(mined_terms)
        lexicons |= {
            f"mined_words_{n}": mined_terms[kinds == 0][n::_MINED_WORD_LISTS]
            for n in range(_MINED_WORD_LISTS)
        }
        lexicons |= {
            f"mined_stems_{stem}": mined_terms[kinds == kind]
            for kind, stem in enumerate(STEMS)
            if stem
        }
        self.names = (*lexicons, "repeated_hits", "dense_hits", *PATTERNS)
        self._lexicon = HashLookup(np.concatenate(list(lexicons.values())))
        self._voter_of = np.repeat(
            np.arange(len(lexicons)), [len(terms) for terms in lexicons.values()]
        )

    def vote(self, texts: list[str]) -> np.ndarray:
        """Return one bitmask per text, with bit i set if voter ``names[i]`` flags the text."""
        words = PlainWords(texts)
        word_indices, entry_indices = find_occurrences(words, self._lexicon)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            votes, words.owners[word_indices], 1 << self._voter_of[entry_indices]
        )

        hit_counts = np.bincount(
            words.owners[sorted_distinct(word_indices)], minlength=len(texts)
        )
        text_array = pa.array(texts, "str")
        flags_by_voter = {
            "repeated_hits": hit_counts > 1,
            "dense_hits": hit_counts * _WORDS_PER_DENSE_HIT > words.counts,
        }
        flags_by_voter |= {
            name: np.array(pc.match_substring_regex(text_array, pattern))
            for name, pattern in PATTERNS.items()
        }
        return votes + sum(
            flags * (1 << self.names.index(name))
            for name, flags in flags_by_voter.items()
        )

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from ``vote`` into a boolean matrix with one column per voter."""
        return votes[:, None] >> np.arange(len(self.names)) & 1 == 1

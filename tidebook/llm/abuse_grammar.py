"""A weighted finite-state grammar for scoring abusive clauses.

A lexicon maps words to symbols, and each clause passes through five composed transducers. Two emit ``ABUSE``
when they match an insult or a threat, and three adjust its weight based on the preceding context in the clause.
"You are an idiot" scores above "idiot", which scores above "she called him an idiot" and "you are not an idiot".
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidebook.llm.transducers import Transducer, compile_rule, compose
from tidebook.llm.words import TokenizedTexts, split_into_subwords, split_words

(
    OTHER,
    STOP,
    INSULT,
    VIOLENCE,
    INTENSIFIER,
    INTENT,
    TARGET,
    VICTIM,
    NEGATION,
    REPORT,
    QUOTE,
    ABUSE,
) = range(12)

# English words grouped by grammar symbol. Insults in other languages are learned from labeled data.
WORDS = {
    STOP: ". but however",
    VIOLENCE: "kill murder hurt stab shoot strangle punch slap torture",
    INTENSIFIER: "complete total utter absolute such so fucking damn bloody",
    INTENT: "i'll we'll will shall gonna going wanna want should go",
    TARGET: "you your you're yourself yourselves u ur",
    VICTIM: "him her them",
    NEGATION: "not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't ain't",
    REPORT: "said says told wrote writes called calls calling shouted claimed reported quoted word term",
    QUOTE: '"',
}
# English insults and their weights. Words that also have a harmless meaning get lower weights.
INSULTS = {
    **dict.fromkeys("idiot idiots moron morons imbecile cretin dumbass".split(), 1.0),
    **dict.fromkeys("scum scumbag asshole bastard bitch".split(), 1.0),
    **dict.fromkeys(
        "stupid dumb loser losers jerk pathetic worthless disgusting".split(), 0.8
    ),
    **dict.fromkeys("trash garbage clown fool freak ugly useless".split(), 0.4),
}
# Lexicon entries that end with this wildcard match by prefix.
STEM_WILDCARD = "*"


def _insult_rule(intensified, symbol):
    if symbol == INSULT:
        return False, ABUSE, 1.5 if intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_rule(state, symbol):
    """Match an intent word, a violent verb within the next three words, and a person directly after the verb."""
    expected_symbol, skips_remaining = state
    if expected_symbol == VICTIM and symbol in (TARGET, VICTIM):
        return (INTENT, 0), ABUSE, 4.0 if symbol == TARGET else 2.5
    if symbol == INTENT:
        return (VIOLENCE, 2), symbol, 1.0
    if expected_symbol == symbol == VIOLENCE:
        return (VICTIM, 0), symbol, 1.0
    return (
        (expected_symbol, skips_remaining - 1) if skips_remaining else (INTENT, 0),
        symbol,
        1.0,
    )


def _scope(trigger: int, window_size: int, weight: float) -> Transducer:
    """Build a transducer that applies ``weight`` to abuse within ``window_size`` words after ``trigger``."""

    def rule(left, symbol):
        return (
            window_size if symbol == trigger else max(left - 1, 0),
            symbol,
            weight if left and symbol == ABUSE else 1.0,
        )

    return compile_rule(rule, 0, ABUSE + 1)


def _reported_speech_rule(left, symbol):
    """Downweight abuse within six tokens after a reporting word, or in a quotation that opens in that window."""
    weight = 0.15 if left and symbol == ABUSE else 1.0
    if left == "quoted":
        return 0 if symbol == QUOTE else left, symbol, weight
    if symbol == QUOTE and left:
        return "quoted", symbol, weight
    return 6 if symbol == REPORT else max(left - 1, 0), symbol, weight


def build_abuse_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech transducers, in that order."""
    return reduce(
        compose,
        [
            compile_rule(_insult_rule, False, ABUSE + 1),
            compile_rule(_threat_rule, (INTENT, 0), ABUSE + 1),
            _scope(TARGET, 5, 3.0),
            _scope(NEGATION, 3, 0.05),
            compile_rule(_reported_speech_rule, 0, ABUSE + 1),
        ],
    )


def tokenize_clauses(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase words, with a period for each clause boundary and a token for each double quote."""
    tokens = split_words(pc.replace_substring(texts, "\n", " . "))
    normalized = pc.utf8_lower(tokens.vocabulary)
    for pattern, replacement in (
        (r"(\pL)['’](\pL)", r"\1ʼ\2"),
        (r"[.!?;]+", " . "),
        (r'["“”„«»]', ' " '),
        (r'[^\pL\pN\pM."]+', " "),
        ("ʼ", "'"),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return split_into_subwords(tokens, pc.ascii_split_whitespace(normalized))


def score_clauses(
    tokens: TokenizedTexts, insults: Mapping[str, float], grammar: Transducer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and score of each potentially abusive clause. A score is the sum of its abuse weights."""
    symbols, word_weights = _lookup_symbols_and_weights(tokens.vocabulary, insults)
    symbols = symbols[tokens.codes]
    offsets = np.union1d(np.flatnonzero(symbols == STOP), tokens.bounds)
    candidates = np.unique(
        np.searchsorted(
            offsets,
            np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE)),
            "right",
        )
        - 1
    )
    scores = []
    for start, end in zip(
        offsets[candidates].tolist(), offsets[candidates + 1].tolist()
    ):
        path = zip(
            grammar.run(symbols[start:end].tolist()),
            word_weights[tokens.codes[start:end]].tolist(),
        )
        scores.append(
            sum(
                rule_weight * word_weight
                for (output, rule_weight), word_weight in path
                if output == ABUSE
            )
        )
    return np.searchsorted(tokens.bounds, offsets[candidates], "right") - 1, np.array(
        scores, float
    )


def _lookup_symbols_and_weights(
    vocabulary: pa.Array, insults: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word's symbol and weight. An exact match takes precedence, then the longest matching stem."""
    entries = pa.array(list(insults), vocabulary.type)
    entry_weights = np.array([*insults.values(), np.nan])
    word_weights = np.zeros(len(vocabulary))
    stem_lengths = sorted(
        {len(entry) - 1 for entry in insults if entry.endswith(STEM_WILDCARD)}
    )
    for lookup_keys in [
        *(extract_stems(vocabulary, length) for length in stem_lengths),
        vocabulary,
    ]:
        matched_weights = entry_weights[
            pc.index_in(lookup_keys, entries).fill_null(-1).to_numpy()
        ]
        word_weights = np.where(
            np.isnan(matched_weights), word_weights, matched_weights
        )
    symbols = np.where(word_weights > 0, INSULT, OTHER).astype(np.uint8)
    for symbol, words in WORDS.items():
        symbols[
            pc.is_in(vocabulary, pa.array(words.split())).to_numpy(zero_copy_only=False)
        ] = symbol
    return symbols, np.where(symbols == INSULT, word_weights, 1.0)


def extract_stems(vocabulary: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each word plus the wildcard, or null for shorter words."""
    stems = pc.utf8_replace_slice(vocabulary, length, 2**31, STEM_WILDCARD)
    return pc.if_else(pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None)

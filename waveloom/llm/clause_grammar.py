"""A weighted finite-state grammar for detecting abusive clauses.

Tokens are mapped to symbols. Five composed transducers detect insults and threats, increase a clause's weight if it
targets someone, and decrease it if the abuse is negated, quoted or reported. An insult on its own has weight 1.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from enum import IntEnum
from itertools import chain

from waveloom.llm.transducers import Arc, Transducer, compose, build_transition_table


class Symbol(IntEnum):
    """Token categories. ``ABUSE`` and ``THREAT`` are output symbols that only the transducers emit."""

    (
        OTHER,
        INSULT,
        INTENT,
        HARM,
        TARGET,
        NEGATION,
        REPORT,
        QUOTE,
        PAUSE,
        STOP,
        LINE,
        ABUSE,
        THREAT,
    ) = range(13)


# English cue words and punctuation. Insults in other languages are learned from labels.
CUE_WORDS = {
    Symbol.INSULT: """asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiotic idiots imbecile jerk
        loser losers moron moronic morons pathetic scum scumbag slut stupid trash vermin whore worthless""",
    Symbol.INTENT: "will i'll we'll gonna going should must deserve deserves hope want wanna go",
    Symbol.HARM: "kill killed murder stab shoot shot strangle hang hurt punch torture destroy",
    Symbol.TARGET: "you you're youre your yours yourself yourselves y'all",
    Symbol.NEGATION: "not no never nobody hardly isn't aren't wasn't weren't ain't don't doesn't won't wouldn't",
    Symbol.REPORT: "said says told wrote writes called claimed claims shouted yelled posted quoted reported alleged",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", :",
    Symbol.STOP: ". ! ? ; but however",
}

_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[\n"“”„«»,:.!?;]""")
_WORD_BREAK_PATTERN = re.compile(r"[^\w'’]")
_CLAUSE_ENDS = (Symbol.PAUSE, Symbol.STOP, Symbol.LINE)
_SENTENCE_ENDS = (Symbol.STOP, Symbol.LINE)
_ATTACK_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)

_MOST_INSULTS, _SCOPE_WORDS = 4, 4
_AIMED_INSULT = 4.0
_AIMED_THREAT = 6.0
_UNAIMED_THREAT = 0.02
_NEGATED = 0.05
_REPORTED = 0.1
_CACHED_WORDS = 400_000
_CHARACTERS_AT_ONCE = 1 << 16


def _insult_transition(seen: int, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for a clause's first insult and scale the weight linearly with the insult count, up to a cap."""
    if symbol != Symbol.INSULT:
        return Arc(0 if symbol in _CLAUSE_ENDS else seen, symbol)
    insult_count = min(seen + 1, _MOST_INSULTS)
    return (
        Arc(insult_count, Symbol.OTHER, insult_count / seen)
        if seen
        else Arc(1, Symbol.ABUSE)
    )


def _threat_transition(scope: int, symbol: Symbol) -> Arc:
    """Emit ``THREAT`` for a harm verb that closely follows an intent word or starts a clause as an imperative."""
    if symbol == Symbol.HARM and scope:
        return Arc(0, Symbol.THREAT)
    if symbol in (*_CLAUSE_ENDS, Symbol.QUOTE):
        return Arc(1, symbol)
    return Arc(_SCOPE_WORDS if symbol == Symbol.INTENT else max(scope - 1, 0), symbol)


def _target_transition(state: tuple[bool, Symbol], symbol: Symbol) -> Arc:
    """At the end of a clause, weight its most severe attack by whether the sentence has targeted someone."""
    is_targeted, attack = state
    if symbol not in _CLAUSE_ENDS:
        return Arc(
            (
                is_targeted or symbol == Symbol.TARGET,
                max(attack, symbol) if symbol in _ATTACK_SYMBOLS else attack,
            ),
            symbol,
        )
    targeted_weights = {Symbol.ABUSE: _AIMED_INSULT, Symbol.THREAT: _AIMED_THREAT}
    weights = targeted_weights if is_targeted else {Symbol.THREAT: _UNAIMED_THREAT}
    return Arc(
        (is_targeted and symbol == Symbol.PAUSE, Symbol.OTHER),
        symbol,
        weights.get(attack, 1.0),
    )


def _negation_transition(scope: int, symbol: Symbol) -> Arc:
    """Down-weight an attack that occurs within a few words after a negation in the same clause."""
    if symbol == Symbol.NEGATION:
        return Arc(_SCOPE_WORDS, symbol)
    weight = _NEGATED if scope and symbol in _ATTACK_SYMBOLS else 1.0
    return Arc(0 if symbol in _CLAUSE_ENDS else max(scope - 1, 0), symbol, weight)


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Down-weight an attack that follows a reporting verb in its sentence or is inside quotes opened on its line."""
    is_reported = symbol == Symbol.REPORT or state[0] and symbol not in _SENTENCE_ENDS
    is_quoted = symbol != Symbol.LINE and state[1] != (symbol == Symbol.QUOTE)
    return Arc(
        (is_reported, is_quoted),
        symbol,
        _REPORTED if any(state) and symbol in _ATTACK_SYMBOLS else 1.0,
    )


GRAMMAR = compose(
    Transducer(0, _insult_transition),
    Transducer(1, _threat_transition),
    Transducer((False, Symbol.OTHER), _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


def iter_tokens(text: str) -> Iterator[str]:
    """Iterate over lowercased words and the punctuation used by the grammar. Long texts are tokenized in chunks."""

    def tokenize_chunks() -> Iterator[list[str]]:
        start = 0
        while start < len(text):
            word_break = _WORD_BREAK_PATTERN.search(text, start + _CHARACTERS_AT_ONCE)
            end = word_break.start() if word_break else len(text)
            yield _TOKEN_PATTERN.findall(text[start:end].lower().replace("’", "'"))
            start = end

    return chain.from_iterable(tokenize_chunks())


class _Lexicon(dict):
    """A token-to-symbol lookup with a bounded cache."""

    def __init__(self, words: Mapping[str, int], stems: Iterable[str]) -> None:
        self._words, self._stems = words, frozenset(stems)
        self._stem_lengths = sorted({len(stem) for stem in self._stems})

    def __missing__(self, token: str) -> int:
        symbol = self._words.get(token)
        if symbol is None:
            has_stem = any(
                token[:length] in self._stems
                for length in self._stem_lengths
                if length < len(token)
            )
            symbol = Symbol.INSULT if has_stem else Symbol.OTHER
        if len(self) == _CACHED_WORDS:
            self.clear()
        if len(token) <= 64:
            self[token] = int(symbol)
        return symbol


class ClauseMatcher:
    """Matches the grammar using a vocabulary of ``cues``, additional ``insults`` and insult prefixes (``stems``)."""

    def __init__(
        self,
        insults: Iterable[str] = (),
        stems: Iterable[str] = (),
        cues: Mapping[Symbol, str] = CUE_WORDS,
    ) -> None:
        words = dict.fromkeys(insults, Symbol.INSULT) | {"\n": Symbol.LINE}
        self._lexicon = _Lexicon(
            words | {word: symbol for symbol in cues for word in cues[symbol].split()},
            stems,
        )
        self._arcs = build_transition_table(
            GRAMMAR, [symbol for symbol in Symbol if symbol not in _ATTACK_SYMBOLS]
        )

    def match(self, text: str) -> tuple[list[float], int]:
        """Return the weight of each clause that contains an attack, and the text's token count."""
        symbols = bytes(map(self._lexicon.__getitem__, iter_tokens(text)))
        weights = []
        if Symbol.INSULT in symbols or Symbol.HARM in symbols:
            state, weight, has_attack = 0, 1.0, False
            for symbol in symbols + bytes([Symbol.LINE]):
                state, output, factor = self._arcs[state][symbol]
                weight *= factor
                has_attack |= output in _ATTACK_SYMBOLS
                if has_attack and output in _CLAUSE_ENDS:
                    weights.append(weight)
                    weight, has_attack = 1.0, False
        return weights, len(symbols)
